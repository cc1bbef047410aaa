"""Test that master data adds little shuffle volume to a ledger build."""

from random import Random

from tallymill import Books, Settings
from tallymill.reports.ledger import general_ledger
from tallymill.reports.tags import pivot_tags_single
from tallymill.session import materialize
from tests.support.checks import (
    configured,
    collect_sorted,
    count_shuffled_rows,
    sum_task_metric,
)
from tests.test_shuffle_volume import LOW_BROADCAST_THRESHOLD_CONF, ROW_COUNT


def test_account_labels_are_not_shuffled_with_journal_lines(spark, small, tmp_path):
    account_name = Random(1).randbytes(25_000).hex()
    rows = []
    small.add("ledger_account", id="7000", account_set_id="chart", name=account_name)
    small.entry("long", "2025-01-15", *[("7000", 1)] * 50)
    books = Books(spark, small.write(), Settings(ledger_tag_types=["Team"]))

    def run_build():
        rows.extend(collect_sorted(general_ledger(books), "ledger_account_name"))

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sum_task_metric(
            spark, run_build, tmp_path, "Shuffle Bytes Written"
        ) < 2 * len(account_name)
    assert rows == [(account_name,)] * 50


def test_unselected_tag_types_do_not_trigger_link_table_shuffle(spark, tmp_path):
    tags_df = spark.range(ROW_COUNT).selectExpr(
        "'main' AS source_relation",
        "md5(string(id)) AS worktag_id",
        "if(id < 2, 'Team', 'Supplier') AS worktag_type",
        "string(id) AS worktag_value",
    )
    links_df = spark.range(ROW_COUNT).selectExpr(
        "'main' AS source_relation",
        "id % 4 AS line",
        "md5(string(id % 4)) AS worktag_id",
    )
    tags_df, rows = materialize(tags_df, "tags"), []

    def run_pivot():
        rows.extend(
            collect_sorted(pivot_tags_single(links_df, tags_df, ["line"], ["Team"]))
        )

    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert count_shuffled_rows(spark, run_pivot, tmp_path) < ROW_COUNT / 10
    assert rows == [(0, "0"), (1, "1")]
