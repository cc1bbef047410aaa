"""Full build of the staging views, reports and key tests."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.audits.keys import report_key_tests, staging_key_tests
from tallymill.operators.frames import aggregate, cast_decimals_to_double, union_by_name
from tallymill.plans.staging import register_staging_views
from tallymill.reports import publish
from tallymill.settings import Settings
from tallymill.sources.books import Books, Source, open_job_books
from tallymill.sources.stores import Store, Target, resolve_target_store

log = logging.getLogger(__name__)

KEY_TESTS = "key_tests"

# The currency and amount columns used for each report's control total.
_CONTROL_TOTALS = {
    publish.LEDGER: ("ledger_currency_id", "ledger_net_amount"),
    publish.BALANCES: ("ledger_currency_id", "period_net_change"),
    publish.BUDGET: ("currency_id", "variance_amount"),
}


def build_all_reports(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Stage the sources, write the reports and all key test results, and summarize the output.

    The ledger is written first and the other reports read it back, so the journals are joined
    once. ``by_month`` partitions it by an added ``accounting_month``. The new tables replace the
    old ones together, once all are complete. A failed build raises its error, leaves the last
    successful build available to readers and is safe to rerun.

    Returns the row count and control total for each report, connection and currency.
    """
    reports, _ = _build(
        open_job_books(spark, source, settings),
        resolve_target_store(spark, target),
        by_month,
    )
    return cast_decimals_to_double(compute_control_totals(reports))


def build_with_key_tests(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Run the full build and return the stored key test results for staging and reports.

    Test failures are recorded and logged. They do not drop rows or block other tests.
    """
    _, test_results_df = _build(
        open_job_books(spark, source, settings),
        resolve_target_store(spark, target),
        by_month,
    )
    return test_results_df


def _build(
    books: Books, store: Store, by_month: bool
) -> tuple[dict[str, DataFrame], DataFrame]:
    register_staging_views(books)
    with store.draft(books.spark) as draft:
        reports = publish.write_draft_reports(books, draft, by_month)
        draft.write(
            KEY_TESTS,
            union_by_name([staging_key_tests(books), report_key_tests(reports)]),
        )
    test_results_df = draft.published[KEY_TESTS]
    if failed_count := test_results_df.filter("status = 'error'").count():
        log.warning(
            "%d key tests failed; see %s", failed_count, store.location(KEY_TESTS)
        )
    return {name: draft.published[name] for name in reports}, test_results_df


def compute_control_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and control total for each report, connection and currency."""
    amount_dfs = []
    for name, report_df in reports.items():
        currency_col, amount_col = _CONTROL_TOTALS[name]
        amount_dfs.append(
            report_df.selectExpr(
                f"'{name}' AS report",
                "source_relation",
                f"{currency_col} AS currency_id",
                f"{amount_col} AS amount",
            )
        )
    return aggregate(
        union_by_name(amount_dfs),
        ["report", "source_relation", "currency_id"],
        row_count="count(*)",
        control_total="sum(abs(amount))",
    )
