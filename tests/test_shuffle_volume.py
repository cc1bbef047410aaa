"""Test that operations on a small subset of a large table avoid shuffling the remaining rows."""

import re

import pytest

from tallymill import Books, Folder, Settings
from tallymill.audits.keys import report_key_tests
from tallymill.operators import compare, joins, keyed, versions
from tallymill.plans.integrity import build_integrity_audits
from tallymill.reports.ledger import get_posted_lines
from tallymill.session import materialize
from tests.support.checks import (
    configured,
    get_physical_plan,
    collect_sorted,
    sum_task_metric,
)

# Lower the broadcast thresholds so that the test tables are treated as large.
LOW_BROADCAST_THRESHOLD_CONF = {
    joins.BROADCAST_SETTING: "16000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def wide(spark):
    """Return a DataFrame with 128-character key and memo columns. The first key is null."""
    df = spark.range(ROW_COUNT).selectExpr(
        "'main' AS source_relation",
        "id",
        "if(id = 0, NULL, sha2(string(id), 512)) AS k",
        "sha2(string(-id), 512) AS memo",
        "0 AS synced_at",
    )
    return materialize(df, "wide")


@pytest.fixture
def measured(spark, tmp_path):
    """Provide a helper that runs a query and returns its rows and shuffle bytes per input row."""

    def measure_shuffle(build_df):
        rows = []
        with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
            shuffle_bytes = sum_task_metric(
                spark,
                lambda: rows.extend(collect_sorted(build_df())),
                tmp_path,
                "Shuffle Bytes Written",
            )
        return rows, shuffle_bytes / ROW_COUNT

    return measure_shuffle


def test_diff_tables_does_not_shuffle_matching_rows_in_full(wide, measured):
    dev_df = (
        wide.filter("id > 1")
        .union(wide.filter("id = 0").fillna(""))
        .union(wide.filter("id = 5"))
    )
    rows, bytes_per_row = measured(
        lambda: compare.diff_tables(wide, dev_df).select("id", "source")
    )
    assert rows == [(0, "from dev"), (0, "from prod"), (1, "from prod")]
    assert bytes_per_row < 100


@pytest.mark.parametrize(
    ("old", "new", "differing"),
    [
        ("'a' AS x, string(NULL) AS y", "string(NULL) AS x, 'a' AS y", 2),
        ("array(1, NULL) AS x", "array(NULL, 1) AS x", 2),
        (
            "explode(array(0d, -0d, double('NaN'))) AS x",
            "explode(array(0d, -double('NaN'))) x",
            0,
        ),
    ],
)
def test_row_hashing_handles_nulls_signed_zeros_and_nans(spark, old, new, differing):
    prod_df, dev_df = (spark.sql(f"SELECT {columns}") for columns in (old, new))
    assert compare.diff_tables(prod_df, dev_df).count() == differing


@pytest.mark.parametrize("limit", ["0", "16"])
def test_saturated_or_disabled_filter_does_not_change_results(spark, wide, limit):
    with configured(spark, {joins.BROADCAST_SETTING: limit}):
        rows = collect_sorted(
            compare.diff_tables(wide, wide.filter("id % 2 = 1")), "id"
        )
    assert rows == [(row_id,) for row_id in range(0, ROW_COUNT, 2)]


def test_column_diff_detects_swapped_values_without_shuffling_unchanged_columns(
    wide, measured
):
    prod_df = wide.selectExpr("*", "id % 2 AS side")
    dev_df = wide.filter("id > 1").selectExpr("*", "1 - id % 2 AS side")
    rows, bytes_per_row = measured(
        lambda: compare.count_column_changes(prod_df, dev_df, ["id"]).filter(
            "status <> 'same'"
        )
    )
    assert rows == [("main", "side", "changed", ROW_COUNT - 2, 2, 0, ROW_COUNT - 2)]
    assert bytes_per_row < 100


def test_join_keys_match_across_integer_types(spark, wide):
    keys_df = spark.range(0, ROW_COUNT, 2).selectExpr("int(id) AS id")
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            joins.restrict(wide, keys_df).count()
            == joins.anti_join_keys(wide, keys_df).count()
            == ROW_COUNT / 2
        )


def test_deduplication_shuffles_only_keys_with_multiple_versions(wide, measured):
    versions_df = wide.union(wide.filter("id % 100 = 0").replace(0, 1, "synced_at"))
    versions_df = versions_df.union(wide.filter("id = 7"))
    rows, bytes_per_row = measured(
        lambda: versions.get_latest_stored_versions(versions_df, ["k"])
    )
    assert rows == collect_sorted(versions.get_latest_versions(versions_df, ["k"]))
    assert bytes_per_row < 50


def test_anti_join_with_many_keys_does_not_shuffle_retained_rows(wide, measured):
    keys_df = materialize(wide.filter("id % 20 = 0").select("k"), "keys")
    rows, bytes_per_row = measured(lambda: joins.anti_join_keys(wide, keys_df))
    assert rows == collect_sorted(wide.filter("id % 20 <> 0"))
    assert bytes_per_row < 50


def test_key_tests_report_exact_counts_without_shuffling_unique_keys(wide, measured):
    ledger_df = wide.union(wide.filter("id < 3")).selectExpr(
        "k AS general_ledger_id",
        "id AS journal_entry_id",
        "nullif(id, 9) journal_entry_line_index",
    )
    columns = ["column_name", "test", "checked_rows", "failures"]
    rows, bytes_per_row = measured(
        lambda: report_key_tests({"general_ledger": ledger_df}).select(columns)
    )
    assert rows == [
        ("general_ledger_id", "not_null", ROW_COUNT + 3, 2),
        ("general_ledger_id", "unique", ROW_COUNT + 3, 3),
        ("journal_entry_id", "not_null", ROW_COUNT + 3, 0),
        ("journal_entry_line_index", "not_null", ROW_COUNT + 3, 1),
    ]
    assert bytes_per_row < 50


def with_journals(books, folder, **tables):
    for name, df in tables.items():
        Folder(str(folder)).write(name, df)
    landed_books = Books(books.spark, folder)
    return books.with_landed(**{name: landed_books.unrounded(name) for name in tables})


def test_only_headers_of_large_entries_are_shuffled_twice(
    spark, small, tmp_path, wide, measured
):
    entries_df = wide.selectExpr(
        "source_relation",
        "string(id) AS id",
        "memo",
        "'POSTED' AS journal_entry_status",
    )
    lines_df = wide.selectExpr(
        "source_relation",
        "if(id < 150, '0', string(id)) AS journal_entry_id",
        "if(id < 150, id, 0) AS index",
    )
    books = with_journals(
        Books(spark, small.write()),
        tmp_path,
        journal_entry=entries_df,
        journal_entry_line=lines_df,
    )
    columns = ["journal_entry_id", "journal_entry_line_index", "journal_entry_memo"]
    untagged_rows, baseline_bytes_per_row = measured(
        lambda: get_posted_lines(books).select(columns)
    )
    rows, bytes_per_row = measured(
        lambda: get_posted_lines(books, tags=["Team"]).select(columns)
    )
    assert (len(rows), rows) == (ROW_COUNT, untagged_rows)
    assert bytes_per_row < 1.2 * baseline_bytes_per_row


def test_budget_reconciliation_joins_ledger_to_tags_once(spark, messy):
    settings = Settings(
        fiscal_calendar=True, business_plans=True, budget_tag_types=["Team"]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            build_integrity_audits(Books(spark, messy, settings))["reconcile_budget"]()
        )
    assert len(re.findall(r"SortMergeJoin \[journal_entry_id", plan)) == 1


def test_filtering_by_many_changed_keys_does_not_shuffle_unmatched_rows(wide, measured):
    changed_keys = keyed.KeySet(wide.filter("id % 20 = 0"), ["k"])
    rows, bytes_per_row = measured(lambda: changed_keys.pick(wide))
    assert rows == collect_sorted(wide.filter("id % 20 = 0"))
    assert bytes_per_row < 50
