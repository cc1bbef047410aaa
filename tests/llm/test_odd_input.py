"""Test the invariants that every operator and pipeline stage must preserve on edge-case input."""

import os
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallymill.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality,
    repeated_lines,
    secret_scan,
    sharding,
    tokens,
    toxicity,
    winnowing,
)
from tests.llm.corpus import generate_text, table
from tests.support.checks import collect_sorted

LEAKED_TEXT = generate_text(30, "leak")

# Names that collide with output or intermediate columns, or that require quoting.
CONFLICTING_COLUMNS = [
    *"score Score_ shard size taken pieces secrets leaks n_lines kept node row source_size".split(),
    *"document label draw lot _fields _document _dropped _mix _slot _owner _leaks _copy".split(),
    *"script language measure value low readings f reasons _script_bands".split(),
    "a.b",
    "back`tick",
]
EDGE_CASE_ROWS = [
    (1, None, "ka", "web"),
    (2, "", None, "web"),
    (3, " \n\t", "ka", None),
    (4, generate_text(60, 4), "ka", "web"),
    (4, generate_text(60, 4), "ka", "web"),
    (4, generate_text(60, 5), None, None),
    (None, generate_text(60, 6, "ur"), "ur", "books"),
    (None, None, None, None),
    (5, generate_text(60_000, 7, "ur"), "ur", "books"),
    (6, f"\x00😀 {LEAKED_TEXT}", "ka", ""),
]


def make_labels(docs):
    return docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS toxic")


def make_benchmark_items(docs):
    return table(
        docs.sparkSession,
        item_id=[1, None],
        question=[LEAKED_TEXT, None],
        answer=[None, ""],
    )


def judged(docs):
    metrics_df = quality.compute_text_metrics(docs)
    return quality.apply_quality_rules(
        metrics_df, quality.fit_quality_bounds(metrics_df, min_documents=2)
    )


COLUMN_ADDING_TRANSFORMS = {
    "quality": judged,
    "secrets": secret_scan.find_secrets,
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, make_labels(docs))
    ),
    "lines": lambda docs: repeated_lines.drop_repeated_lines(docs, min_documents=2),
    "language": lambda docs: language.identify_languages(
        docs, language.fit_language_model(docs)
    ),
    "leaks": lambda docs: decontamination.find_leaks(docs, make_benchmark_items(docs)),
    "mixing": lambda docs: mixing.select_blocks(
        docs, mixing.MixConfig((1,), 2, max_epochs=2)
    ),
    "fingerprints": winnowing.fingerprint_documents,
    "shards": sharding.assign_shards,
    "tokens": lambda docs: tokens.count_tokens(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd corpus")
    columns = dict(zip(["doc_id", "text", "lang", "source"], zip(*EDGE_CASE_ROWS)))
    table(spark, **columns).write.parquet(str(folder / "documents.parquet"))
    table(spark, item_id=[1, None], text=[LEAKED_TEXT, None]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def plain(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def cluttered(plain):
    return plain.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def count_row_values(df, columns):
    return Counter(repr([row[name] for name in columns]) for row in df.collect())


@pytest.mark.parametrize("name", COLUMN_ADDING_TRANSFORMS)
def test_transform_preserves_input_and_is_unaffected_by_extra_columns(
    plain, cluttered, name
):
    baseline_df = COLUMN_ADDING_TRANSFORMS[name](plain)
    result_df = COLUMN_ADDING_TRANSFORMS[name](cluttered)
    passthrough_columns = [
        *plain.columns,
        *(set(CONFLICTING_COLUMNS) - set(baseline_df.columns)),
    ]
    assert sorted(result_df.columns) == sorted(
        {*baseline_df.columns, *CONFLICTING_COLUMNS}
    )
    assert count_row_values(result_df, passthrough_columns) == count_row_values(
        cluttered, passthrough_columns
    )
    assert count_row_values(result_df, baseline_df.columns) == count_row_values(
        baseline_df, baseline_df.columns
    )
    assert baseline_df.drop(*plain.columns).dropna().count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("name", COLUMN_ADDING_TRANSFORMS)
def test_transform_returns_empty_result_for_empty_input(plain, name):
    result_df = COLUMN_ADDING_TRANSFORMS[name](plain.filter("doc_id < 0"))
    assert result_df.collect() == []
    assert set(result_df.columns) > set(plain.columns)


@pytest.mark.parametrize("name", COLUMN_ADDING_TRANSFORMS)
def test_transform_handles_very_long_single_word_texts(spark, name):
    texts = ["x" * 300_000, "😀a" * 20_000]
    docs = table(
        spark, doc_id=[0, 1], text=texts, lang=["ka", "ur"], source=["web", None]
    )
    assert len(COLUMN_ADDING_TRANSFORMS[name](docs).drop("text").collect()) == 2


def test_near_duplicate_grouping_returns_one_row_per_input_row(cluttered):
    groups_df = near_duplicates.find_near_duplicate_groups(cluttered)
    assert collect_sorted(
        groups_df, "doc_id", "component_id", "kept"
    ) == collect_sorted(cluttered, "doc_id", "doc_id", "true")
    assert (
        near_duplicates.find_near_duplicate_groups(
            cluttered.filter("doc_id < 0")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("stage", "expected_ids"),
    [
        ("language_id", [4, 4, 4, 5, 6, None]),
        ("near_dedup", [1, 2, 3, 4, 4, 5, 6, None, None]),
        ("decontamination", [1, 2, 3, 4, 4, 4, 5, None, None]),
        ("sharding", [1, 2, 3, 4, 4, 4, 5, 6, None, None]),
    ],
)
def test_stage_handles_edge_case_rows_as_documented(
    spark, folder, cluttered, stage, expected_ids
):
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, cluttered, folder)
    assert result_df.columns == cluttered.columns
    assert [doc_id for (doc_id,) in collect_sorted(result_df, "doc_id")] == expected_ids


def test_mixing_stage_doubles_small_sources_and_drops_empty_texts(
    spark, folder, cluttered
):
    mixed_df = corpus_pipeline.mix_sources(spark, cluttered, folder)
    assert mixed_df.columns == cluttered.columns
    small_sources_df = mixed_df.filter("source IS DISTINCT FROM 'books'")
    assert Counter(collect_sorted(small_sources_df, "doc_id", "source")) == {
        (4, "web"): 4,
        (4, None): 2,
        (6, ""): 2,
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_result_for_empty_input(spark, folder, plain, stage):
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, plain.filter("doc_id < 0"), folder
    )
    assert result_df.collect() == []
    assert result_df.columns[:4] == plain.columns
