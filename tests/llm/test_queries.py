"""Integration tests for the queries and the pipeline on the sample corpus."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import pairwise

import pytest
import sentencepiece

import corpus_pipeline
from tallymill.definitions import SqlDefinitions
from tallymill.llm import queries
from tallymill.llm.__main__ import main
from tallymill.llm.near_duplicates import Similarity
from tests.llm.corpus import (
    MANY_PARTITIONS_CONF,
    create_documents,
    generate_text,
    table,
)
from tests.llm.test_near_duplicates import brute_force_components
from tests.support.checks import (
    configured,
    connect_duckdb,
    sort_nulls_last,
    collect_sorted,
)


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


def run_sql(data_dir, sql, result_df=None):
    connection = connect_duckdb(data_dir)
    if result_df is not None:
        connection.register("result", result_df.toArrow())
    return connection.sql(sql).fetchall()


@pytest.mark.parametrize(
    "query", [queries.boilerplate_removal, queries.near_duplicate_components]
)
def test_queries_match_sql_definitions(spark, folder, query):
    expected = run_sql(folder, SqlDefinitions().statement(query.__name__))
    assert collect_sorted(query(spark, folder)) == sort_nulls_last(expected)


def test_pipeline_deduplication_matches_brute_force(spark, folder):
    doc_ids, texts = zip(
        *run_sql(folder, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    components = sorted(
        {
            component
            for _, component in brute_force_components(texts, Similarity(5, 0.8))
        }
    )
    docs_df = queries.read_table(spark, folder, "documents")
    deduplicated_ids = collect_sorted(
        corpus_pipeline.keep_one_copy(spark, docs_df, folder), "doc_id"
    )
    assert deduplicated_ids == [(doc_ids[component],) for component in components]
    assert len(deduplicated_ids) < len(set(texts))


def test_flags_documents_with_long_benchmark_overlap_as_contaminated(spark, folder):
    expected = sort_nulls_last(
        run_sql(folder, SqlDefinitions().statement("documents_sharing_item_runs"))
    )
    assert expected
    assert (
        collect_sorted(
            queries.benchmark_leaks(spark, folder).filter("contaminated"), "doc_id"
        )
        == expected
    )


def test_secret_counts_and_digests_match_sql_reference(spark, folder):
    ((assignment_count, all_match),) = run_sql(
        folder,
        """SELECT sum(n_assign), bool_and(n_hex = len(regexp_extract_all(text, '[0-9a-f]{16,}'))
            AND n_access = len(regexp_extract_all(text, 'AKIA[A-Z0-9]{14,}'))
            AND base_sha256 = sha256(spans))
        FROM result JOIN documents USING (doc_id)""",
        queries.secret_spans(spark, folder),
    )
    assert assignment_count and all_match


def test_language_identification_is_accurate_on_held_out_documents(spark, folder):
    sql = """SELECT avg((lang = lang_pred)::INT)
        FROM result JOIN documents USING (doc_id) WHERE held_out"""
    assert run_sql(folder, sql, queries.document_languages(spark, folder))[0][0] > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    ((recall, false_positive_rate),) = run_sql(
        data_dir,
        """SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0)
        FROM result JOIN labels USING (doc_id) WHERE held_out""",
        queries.toxicity_scores(spark, data_dir),
    )
    assert recall > 0.85
    assert false_positive_rate < 0.01


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_held_out_labels_and_sources_do_not_affect_scores(
    spark, folder, tmp_path, query
):
    held_out = "crc32(binary(string(doc_id))) % 5 = 0"
    exprs_by_table = {
        "documents": [
            "text",
            f"if({held_out}, 'xx', lang) AS lang",
            "'other' AS source",
        ],
        "labels": [f"if({held_out}, 1 - toxic, toxic) AS toxic"],
    }
    for name, columns in exprs_by_table.items():
        modified_df = queries.read_table(spark, folder, name).selectExpr(
            "doc_id", *columns
        )
        modified_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    columns = ("doc_id", "round(score, 9)")
    assert collect_sorted(query(spark, str(tmp_path)), *columns) == collect_sorted(
        query(spark, folder), *columns
    )


def test_source_word_counts_are_within_three_blocks_of_target(spark, folder):
    ((max_deviation, budget_ratio, within_epoch_limit),) = run_sql(
        folder,
        """SELECT max(abs(words - goal)), sum(goal) / sum(available), bool_and(within_epochs)
        FROM (SELECT sum(taken) AS words, max(target) AS goal, sum(size) AS available,
                bool_and(taken <= 2 * size) AS within_epochs
            FROM result JOIN documents USING (doc_id) GROUP BY source)""",
        queries.source_mix(spark, folder),
    )
    assert max_deviation <= 3 * queries.TRAINING_MIX.block_words
    assert budget_ratio == pytest.approx(1.5)
    assert within_epoch_limit


def test_token_counts_match_sentencepiece(spark, folder):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = [
        (doc_id, len(text.encode()), count := len(tokenizer.encode(text)), count > 4096)
        for doc_id, text in run_sql(
            folder, "SELECT doc_id, coalesce(text, '') FROM documents"
        )
    ]
    assert collect_sorted(queries.token_counts(spark, folder)) == sort_nulls_last(
        expected
    )


def test_cli_sharding_preserves_all_documents(spark, folder, tmp_path):
    main(
        ["sharded_documents", "--source", folder, "--output", str(tmp_path / "out")],
        spark,
    )
    sharded_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted(sharded_df.drop("shard")) == sort_nulls_last(
        run_sql(folder, "FROM documents")
    )


def test_cli_repairs_and_indexes_conversations(spark, tmp_path):
    # The chat turns are synthetic test data.
    roles = ["user", "assistant", "user", "user"]
    texts = ["Hi.", "Hello.", "Hi.", "Anyone?"]
    turns_df = table(
        spark, conv_id=[1, 1, 2, 2], turn=[0, 1, 0, 1], role=roles, text=texts
    )
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))

    def run_cli_query(query):
        main(
            [query, "--source", str(tmp_path), "--output", str(tmp_path / query)], spark
        )
        return spark.read.parquet(str(tmp_path / query))

    assert collect_sorted(
        run_cli_query("repaired_conversations"), "conv_id", "audit", "turns.role"
    ) == [
        (1, "KK", ["user", "assistant"]),
        (2, "KR", ["user", "assistant"]),
    ]
    shared_prefixes_df = run_cli_query("conversation_prefixes").filter("n_convs = 2")
    assert collect_sorted(
        shared_prefixes_df, "depth", "n_children", "saved_tokens"
    ) == [(0, 1, 3), (1, 2, 3)]


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.boilerplate_removal,
        queries.source_mix,
        queries.quality_verdicts,
        queries.repaired_conversations,
        queries.conversation_prefixes,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_data, query):
    """Simulate executor loss by unregistering all shuffle output on the host, as Spark does."""
    data_dir = str(sample_data / "sf0.001")
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    with configured(spark, MANY_PARTITIONS_CONF), ThreadPoolExecutor(
        max_workers=1
    ) as pool:
        future = pool.submit(lambda: collect_sorted(query(spark, data_dir)))
        for _ in range(12):
            wait([future], timeout=0.6)
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
    assert future.result() == collect_sorted(query(spark, data_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [
        generate_text(128, seed, ("ka", "ur")[seed % 2]) for seed in range(40)
    ]
    benchmark_text = generate_text(25, "item")
    mixed_language_text = (
        f"{generate_text(60, 'half', 'ka')} {generate_text(60, 'half', 'ur')}"
    )
    bad_texts = [
        "1234 !",
        mixed_language_text,
        clean_texts[0],
        clean_texts[1] + " ur",
        f"{generate_text(90, 'host')} {benchmark_text}",
    ]
    docs_df = create_documents(
        spark,
        clean_texts + bad_texts,
        lang=["ka", "ur"] * 20 + [None] * 5,
        source=["a"] * 10 + ["b"] * 35,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, item_id=[0], text=[benchmark_text]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mix_df.columns == [*docs_df.columns, "shard"]
    assert [
        doc_id for (doc_id,) in collect_sorted(mix_df.select("doc_id").distinct())
    ] == [*range(40)]
    assert collect_sorted(mix_df.groupBy("source").count()) == [("a", 20), ("b", 40)]


def test_quality_rules_agree_with_quality_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    ((good_pass_rate, bad_pass_rate),) = run_sql(
        data_dir,
        """SELECT avg(kept::INT) FILTER (quality = 1), avg(kept::INT) FILTER (quality = 0)
        FROM result JOIN labels USING (doc_id) WHERE NOT base_failed""",
        queries.quality_verdicts(spark, data_dir),
    )
    assert (good_pass_rate > 0.98, bad_pass_rate < 0.2) == (True, True), (
        good_pass_rate,
        bad_pass_rate,
    )


def test_pipeline_shards_preserve_source_mix_and_separate_duplicates(spark):
    docs_df = spark.range(6400).selectExpr(
        "id AS doc_id",
        "repeat('word ', 20 + id % 41) AS text",
        "least(id % 5, 2) AS source",
    )
    mix_df = corpus_pipeline.mix_sources(spark, docs_df, "")
    sharded_rows = corpus_pipeline.place_on_shards(spark, mix_df, "").collect()
    word_counts, source_totals = Counter(), Counter()
    for row in sharded_rows:
        word_counts[row.source, row.shard] += row.text.count(" ")
        source_totals[row.source] += row.text.count(" ")
    assert len(word_counts) == 3 * 64
    assert all(
        abs(count - source_totals[source] / 64) < 64 + 60
        for (source, _), count in word_counts.items()
    )

    duplicate_count = len(sharded_rows) - len({row.doc_id for row in sharded_rows})
    assert (
        sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(sharded_rows))
        < 0.03 * duplicate_count
    )
    with configured(spark, MANY_PARTITIONS_CONF):
        repartitioned_rows = corpus_pipeline.place_on_shards(
            spark, mix_df.repartition(5), ""
        ).collect()
    assert sorted(repartitioned_rows, key=lambda row: row.shard) == sorted(
        sharded_rows, key=lambda row: row.shard
    )


def test_pipeline_assigns_shards_using_lookup_table(spark, monkeypatch):
    docs_df = spark.range(12_800).selectExpr(
        "id AS doc_id", "'some words' AS text", "'a' AS source"
    )

    def collect_assignments():
        return dict(
            collect_sorted(
                corpus_pipeline.place_on_shards(spark, docs_df, ""), "doc_id", "shard"
            )
        )

    baseline = collect_assignments()
    original_lookup_table = corpus_pipeline.sharding.lookup_table
    monkeypatch.setattr(
        corpus_pipeline.sharding,
        "lookup_table",
        lambda *args: [(shard + 1) % 64 for shard in original_lookup_table(*args)],
    )
    shifted_count = sum(
        shard == (baseline[doc_id] + 1) % 64
        for doc_id, shard in collect_assignments().items()
    )
    assert shifted_count > 0.95 * 12_800
    assert Counter(baseline.values()) == dict.fromkeys(range(64), 200)
