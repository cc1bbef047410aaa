"""Test the physical plan properties that the jobs depend on at scale."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tallymill import Books, Catalog, Folder, Settings
from tallymill.analyses.queries import postings_by_source, trial_balance
from tallymill.cli import available_queries
from tallymill.operators.joins import BROADCAST_SETTING
from tallymill.plans.colocation import colocate_sources
from tallymill.reports.ledger import general_ledger, get_posted_lines
from tallymill.settings import COST_CENTER, STANDARD_SETTINGS
from tests.support.checks import (
    assert_matches_definition,
    configured,
    get_physical_plan,
    collect_sorted,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE thresholds to match the size of the test tables.
SKEW_JOIN_CONF = {
    **NO_AUTO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def books_with_a_hot_entry(spark, small, tmp_path):
    """Return skewed books: one entry has a third of all lines, half of which share a line key."""
    for i in range(50):
        small.entry(f"e{i}", "2025-01-15", ("6000", 1, [(COST_CENTER, "a")]))
    lines_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "'main' AS source_relation",
        "if(id % 3 = 0, 'e0', concat('e', id)) AS journal_entry_id",
        "if(id % 6 = 0, 0L, id) AS index",
        "if(id % 3 = 0, sha2(string(id), 512), '') AS memo",
    )
    Folder(str(tmp_path)).write("journal_entry_line", lines_df)
    skewed_lines_df = Books(spark, tmp_path).landed("journal_entry_line")
    return Books(spark, small.write()).with_landed(journal_entry_line=skewed_lines_df)


def count_skew_joins(lines_df):
    per_entry_df = lines_df.groupBy("journal_entry_id", "source_relation").agg(
        {
            name: "max"
            for name in lines_df.columns
            if name.endswith(("memo", "reference_id"))
        }
    )
    per_entry_df.collect()
    return (
        get_physical_plan(per_entry_df).partition("Initial Plan")[0].count("skew=true")
    )


def test_tag_and_header_joins_split_skewed_partitions(spark, books_with_a_hot_entry):
    with configured(spark, SKEW_JOIN_CONF):
        assert (
            count_skew_joins(
                get_posted_lines(books_with_a_hot_entry, tags=[COST_CENTER])
            )
            == 2
        )


def test_current_header_join_splits_skewed_partitions(spark, books_with_a_hot_entry):
    books = books_with_a_hot_entry.with_settings(current_versions=True)
    with configured(spark, SKEW_JOIN_CONF):
        assert count_skew_joins(get_posted_lines(books)) == 1


def test_old_versions_are_dropped_before_shuffle(spark, messy):
    books = Books(spark, messy, Settings(current_versions=True))
    before_shuffle = get_physical_plan(books.staged("journal_entry_line")).partition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit .*Partial", before_shuffle)


def test_old_versions_of_posted_lines_are_dropped_before_first_shuffle(spark, messy):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_physical_plan(
            get_posted_lines(Books(spark, messy, Settings(current_versions=True)))
        )
    lines_plan = plan.partition("FileScan")[0]
    before_first_shuffle = lines_plan.rpartition("Exchange")[2]
    assert re.search(
        "WindowGroupLimit .*journal_entry_line_index.*Partial", before_first_shuffle
    )


def test_tagged_lines_are_shuffled_once(spark, messy):
    def count_memo_shuffles(node):
        children = node.children()
        is_memo_shuffle = (
            node.nodeName() == "Exchange" and "line_memo" in node.output().toString()
        )
        return is_memo_shuffle + sum(
            count_memo_shuffles(children.apply(n)) for n in range(children.size())
        )

    with configured(spark, NO_AUTO_BROADCAST_CONF):
        ledger_df = general_ledger(Books(spark, messy, STANDARD_SETTINGS))
        assert (
            count_memo_shuffles(
                ledger_df._jdf.queryExecution().executedPlan().initialPlan()
            )
            == 1
        )


def test_tag_aggregations_share_one_shuffle(spark, messy):
    plan = get_physical_plan(get_posted_lines(Books(spark, messy), tags=[COST_CENTER]))
    agg_plan = plan[
        plan.index("ObjectHashAggregate") : plan.rindex("ObjectHashAggregate")
    ]
    assert "Exchange" not in agg_plan


def test_tags_join_to_correct_lines_in_large_entry(spark, small):
    small.header("long")
    small.header("long")
    indexes = [-200, -1, 0, 63, 64, 65, 10**12, None]
    for index in indexes:
        small.line("long", "6000", 1, [(COST_CENTER, str(index))], index=index)
    lines_df = get_posted_lines(Books(spark, small.write()), tags=[COST_CENTER])
    assert collect_sorted(
        lines_df, "journal_entry_line_index", "bigint(cost_center_reference_id)"
    ) == [(index, index) for index in indexes for _ in range(2)]


def test_master_data_is_broadcast_only_below_threshold(spark, messy):
    books = Books(spark, messy, STANDARD_SETTINGS)
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        baseline_df = general_ledger(books)
        join_keys = re.findall(
            r"SortMergeJoin \[([a-z_]+)", get_physical_plan(baseline_df)
        )
        assert join_keys == ["journal_entry_id"] * 3
        with configured(spark, {BROADCAST_SETTING: "0"}):
            no_broadcast_df = general_ledger(books)
            assert "Broadcast" not in get_physical_plan(no_broadcast_df)
            assert no_broadcast_df.count() == baseline_df.count()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(postings_by_source(spark, messy))
    assert "GreaterThanOrEqual(accounting_date,2025-10-01)" in plan
    assert "EqualTo(journal_entry_status,POSTED)" in plan
    assert "memo" not in plan
    assert "ledger_account.parquet" not in plan


def test_colocated_journals_are_joined_without_shuffle(spark, messy):
    books = colocate_sources(
        Books(spark, messy), Catalog("colocated_by_test"), buckets=4
    )
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        assert (
            get_physical_plan(trial_balance(spark, messy)).count(
                "Exchange hashpartitioning"
            )
            == 3
        )
        assert (
            get_physical_plan(trial_balance(spark, books)).count(
                "Exchange hashpartitioning"
            )
            == 1
        )
        assert_matches_definition(trial_balance(spark, books), messy, "trial_balance")


@pytest.mark.parametrize(
    "name",
    [
        "account_statement",
        "sequence_gaps",
        "linked_entry_groups",
        "stream_entry_completion",
    ],
)
def test_results_are_correct_after_shuffle_output_loss(spark, messy, name):
    """Simulate executor loss by unregistering all shuffle output on the host, as Spark does."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()

    def check_query_result():
        assert_matches_definition(available_queries()[name](spark, messy), messy, name)

    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf), ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(check_query_result)
        for _ in range(12):
            wait([future], timeout=0.25)
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
    future.result()
