"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a session, the previous stage's output and the corpus directory. Its result is
materialized in the shared checkpoint directory, so losing an executor never recomputes an earlier
stage. The first stage drops null and empty texts and the second drops duplicate rows. Null ids,
languages and sources pass through, as do extra columns, except that the last stage overwrites an
existing ``shard`` column.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    queries,
    sharding,
)
from tallymill.llm.columns import unique_column_name
from tallymill.session import materialize, apply_job_settings


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose language the model cannot clearly identify."""
    apply_job_settings(spark)
    return language.filter_by_language(docs, queries.train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    apply_job_settings(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, queries.read_benchmark_items(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Drops empty texts."""
    apply_job_settings(spark)
    return mixing.mix_documents(docs, queries.TRAINING_MIX)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` from the lookup table and sort each shard in a seeded order.

    Only rows that exceed their source's quota on a shard are reassigned, so each shard preserves
    the source mix. All rows are kept, even those without words, and copies of a document are
    spread apart.
    """
    apply_job_settings(spark)
    sort_key_col = unique_column_name(docs, "lot")
    sharded_df = sharding.assign_balanced_shards(
        docs, queries.TRAINING_MIX.shards, sort_key_col
    )
    return (
        sharding.rebalance_by_shard(sharded_df)
        .sortWithinPartitions("shard", sort_key_col)
        .drop(sort_key_col)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the sharded training mix."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
