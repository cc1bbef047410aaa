"""Write the reports as tables. An existing table is replaced only after the write completes."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.dates import ACCOUNTING_MONTH
from tallymill.reports import balances, budget, ledger
from tallymill.session import run_concurrently
from tallymill.sources.books import Books
from tallymill.sources.drafts import Draft
from tallymill.sources.stores import Store

log = logging.getLogger(__name__)

LEDGER = "general_ledger"
BALANCES = "ledger_by_period"
BUDGET = "budget_vs_actuals"
HISTORY = "ledger_history"

LEDGER_MONTH = "accounting_month"


def publish_all_reports(
    books: Books, store: Store, by_month: bool = False
) -> dict[str, DataFrame]:
    """Replace every enabled report, or none of them if one fails."""
    with store.draft(books.spark) as draft:
        report_names = list(write_draft_reports(books, draft, by_month))
    return {name: draft.published[name] for name in report_names}


def write_draft_reports(
    books: Books, draft: Draft, by_month: bool = False
) -> dict[str, DataFrame]:
    """Write every enabled report to a draft, starting with the ledger, which the others read."""
    lines = general_ledger(books, draft, [LEDGER_MONTH] if by_month else [])
    downstream_writes = {BALANCES: lambda: ledger_by_period(lines, draft)}
    if books.settings.budget_report:
        downstream_writes[BUDGET] = lambda: budget_vs_actuals(books, draft, lines)
    return {LEDGER: lines, **run_concurrently(books.spark, downstream_writes)}


def general_ledger(
    books: Books, store: Store | Draft, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the general ledger, optionally partitioned by its columns or by ``accounting_month``.

    Rebalancing on the partition columns keeps every task from writing a file to each partition.
    """
    lines = ledger.general_ledger(books)
    if LEDGER_MONTH in partition_by:
        lines = lines.selectExpr("*", f"{ACCOUNTING_MONTH} AS {LEDGER_MONTH}")
    if partition_by:
        lines = lines.hint("rebalance", *partition_by)
    return store.write(LEDGER, lines, partition_by)


def ledger_by_period(lines: DataFrame, store: Store | Draft) -> DataFrame:
    """Write the monthly balances of a general ledger."""
    return store.write(BALANCES, balances.ledger_by_period(lines))


def budget_vs_actuals(
    books: Books, store: Store | Draft, lines: DataFrame | None = None
) -> DataFrame:
    """Write the budget report and log a warning if any rows have no company."""
    report = store.write(BUDGET, budget.budget_vs_actuals(books, lines))
    if unassigned_count := report.filter("NOT has_company").count():
        log.warning(
            "%s: %d rows have no company and hold budget only", BUDGET, unassigned_count
        )
    return report
