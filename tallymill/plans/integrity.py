"""Run all accounting audits against a freshly built ledger."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.audits import journals, planning, reconciliation
from tallymill.functions.keys import quoted
from tallymill.layout import LINE_KEY
from tallymill.operators.frames import union_by_name
from tallymill.reports.balances import ledger_by_period
from tallymill.reports.budget import budget_vs_actuals
from tallymill.reports.fiscal import assign_fiscal_period
from tallymill.reports.ledger import get_posted_lines, with_net_amounts
from tallymill.session import materialize, run_concurrently
from tallymill.settings import Settings, tag_columns
from tallymill.sources.books import Books, Source, open_job_books
from tallymill.sources.stores import Target, resolve_target_store

# Ledger columns required by the audits and the reports they check.
_AUDITED_COLUMNS = [
    *LINE_KEY,
    "accounting_date",
    "company_id",
    "ledger_account_id",
    "ledger_account_code",
    "currency_id",
    "ledger_currency_id",
    "currency_rate",
    "debit_amount",
    "credit_amount",
    "ledger_debit_amount",
    "ledger_credit_amount",
]


def build_integrity_audits(books: Books) -> dict[str, Callable[[], DataFrame]]:
    """Return the audits enabled by the settings, sharing one freshly materialized ledger.

    Budget tags are joined to the lines together with the headers, which saves the budget report a
    full shuffle of the lines. The reconciliation still resolves the tags independently.
    """
    tag_types = books.settings.budget_tag_types if books.settings.budget_report else ()
    lines = get_posted_lines(books, ledger=True, tags=tag_types)
    lines = lines.selectExpr(*_AUDITED_COLUMNS, *map(quoted, tag_columns(tag_types)))
    ledger = with_net_amounts(materialize(lines, "audited-ledger"))

    def reconcile_periods() -> DataFrame:
        return reconciliation.reconcile_periods(ledger, ledger_by_period(ledger))

    def reconcile_budget() -> DataFrame:
        report = budget_vs_actuals(books, assign_fiscal_period(ledger, books))
        return reconciliation.reconcile_budget(books, report, ledger)

    audits = {
        "unbalanced_entries": partial(journals.unbalanced_entries, ledger),
        "conversion_mismatches": partial(journals.conversion_mismatches, ledger),
        "reconcile_periods": reconcile_periods,
    }
    if books.settings.budget_report:
        audits |= {
            "reconcile_budget": reconcile_budget,
            "multi_valued_budget_tags": partial(
                planning.multi_valued_budget_tags, books
            ),
            "fiscal_calendar_audit": partial(planning.fiscal_calendar_audit, books),
        }
    return audits


def run_integrity_audits(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write each audit's findings to a table named after it and return a pass/fail summary.

    Audits run independently: findings or an error in one do not block the others.
    """
    books = open_job_books(spark, source, settings)
    store = resolve_target_store(spark, target)

    def run_audit(name: str, audit: Callable[[], DataFrame]) -> DataFrame:
        return store.write(name, audit()).selectExpr(
            f"'{name}' AS audit", "count(*) AS finding_count", "count(*) = 0 AS passed"
        )

    audits = {
        name: partial(run_audit, name, audit)
        for name, audit in build_integrity_audits(books).items()
    }
    return union_by_name(run_concurrently(spark, audits).values())
