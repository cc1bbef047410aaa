"""Ready-to-run queries that apply the corpus operators to a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source) and, where needed, ``labels``
(doc_id, toxic) and ``benchmark`` (item_id, text). Document queries return one row per document.
The two conversation queries read ``conversations`` (conv_id, turn, role, text) instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    octet_length,
    sha2,
    size,
    transform,
)

from tallymill.llm import (
    conversation_repair,
    decontamination,
    fertility,
    language,
    mixing,
    near_duplicates,
    prefix_trie,
    quality,
    repeated_lines,
    secret_scan,
    sharding,
    tokens,
    toxicity,
)
from tallymill.llm.columns import clean_text_col
from tallymill.llm.sampling import is_held_out
from tallymill.session import materialize, apply_job_settings

TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
NEAR_DUPLICATE_SIMILARITY = near_duplicates.Similarity(shingle_words=3, threshold=0.85)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder on any Spark-supported storage."""
    return apply_job_settings(spark).read.parquet(f"{folder}/{name}.parquet")


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model, excluding the holdout set."""
    return language.fit_language_model(docs.filter(~is_held_out(col("doc_id"))))


def read_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return decontamination.split_answers(read_table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return credential spans per document, with counts and a digest for the generic kinds.

    ``spans`` covers the full match. ``value_spans`` excludes the variable name in assignments.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column, start_field: str = "start") -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return array_join(spans, ",")

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        format_spans(col("secrets"), "value_start").alias("value_spans"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(col("doc_id"))
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in 10+ documents; return line counts and a digest of the remaining text."""
    return repeated_lines.drop_repeated_lines(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's dominant language and number of language switches."""
    docs = read_table(spark, folder, "documents")
    return language.identify_languages(docs, train_language_model(docs)).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "lang_pred",
        "score",
        expr("bigint(greatest(size(lang_runs) - 1, 0)) AS n_switches"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum scores."""
    docs = read_table(spark, folder, "documents")
    return decontamination.find_leaks(
        docs, read_benchmark_items(spark, folder)
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        *(
            f"coalesce(array_max(leaks.{name}), 0) AS {name}"
            for name in ("bm25", "question_overlap", "answer_overlap")
        ),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.select_blocks(docs, TRAINING_MIX, keep_texts=False).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a shard and rebalance the partitions by shard."""
    return sharding.rebalance_by_shard(
        sharding.assign_shards(read_table(spark, folder, "documents"))
    )


def token_counts(
    spark: SparkSession, folder: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a ``limit``-token context window."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return tokens.count_tokens(
        read_table(spark, folder, "documents"), model_file
    ).select(
        "doc_id",
        octet_length(clean_text_col("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the base rules and the fertility bounds for its language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    metrics_df = materialize(
        quality.compute_text_metrics(docs).drop("text"), "measured-texts"
    )
    return quality.apply_quality_rules(
        metrics_df, quality.fit_quality_bounds(metrics_df)
    ).selectExpr(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "array_join(reasons, ', ') AS reasons",
        "script",
        *(f"fertility[0].{name} AS {name}" for name in fertility.MEASURES),
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repair conversations so that roles alternate, and report the issues found and edits made."""
    return conversation_repair.repair_conversations(
        read_table(spark, folder, "conversations")
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct prefix with its conversation count and the savings from sharing it."""
    return prefix_trie.build_prefix_trie(
        read_table(spark, folder, "conversations")
    ).nodes
