"""Audit entry points that read source tables and return findings, with amounts cast to doubles."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.audits import (
    completeness,
    forensic,
    journals,
    keys,
    planning,
    reconciliation,
)
from tallymill.layout import FISCAL_PERIOD, LINE_KEY
from tallymill.operators.compare import (
    count_column_changes,
    compare_schemas,
    count_diff_rows,
    diff_tables,
)
from tallymill.operators.frames import cast_decimals_to_double, union_by_name
from tallymill.reports import budget, publish
from tallymill.reports.balances import build_balances_from_books, ledger_by_period
from tallymill.reports.ledger import (
    general_ledger,
    is_posted,
    get_posted_entries,
    get_posted_lines,
)
from tallymill.reports.queries import open_budget_books
from tallymill.session import materialize, run_concurrently
from tallymill.sources.books import Source, open_job_books, open_books
from tallymill.sources.stores import Store, Target, as_store, resolve_target_store

log = logging.getLogger(__name__)

# Default overrides that the diff queries apply on top of the production settings.
DEVELOPMENT_CHANGES = {
    "posted_statuses": ("POSTED", "UNPOSTED"),
    "current_versions": True,
}

# Ledger columns needed to derive the keys of the three reports.
_KEYED_COLUMNS = [
    "general_ledger_id",
    *LINE_KEY,
    *FISCAL_PERIOD,
    "accounting_date",
    "company_id",
    "ledger_account_id",
    "ledger_account_code",
    "ledger_currency_id",
    "ledger_net_amount",
]


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the duplicate keys of every staged table."""
    return keys.duplicate_keys(open_job_books(spark, source))


def null_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each not-null constraint on the staged tables."""
    return keys.null_keys(open_job_books(spark, source))


def report_key_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Run uniqueness and not-null tests on the three reports without publishing them."""
    books = open_budget_books(spark, source)
    ledger = materialize(general_ledger(books).select(_KEYED_COLUMNS), "keyed-ledger")
    reports = {
        publish.LEDGER: ledger,
        publish.BALANCES: ledger_by_period(ledger),
        publish.BUDGET: budget.budget_vs_actuals(books, ledger),
    }
    test_results = keys.report_key_tests(reports)
    return test_results.selectExpr(
        "table_name AS report", "column_name", "test", "failures", "status"
    )


def unbalanced_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Posted entries whose debits and credits differ, in ledger or in transaction currency."""
    return cast_decimals_to_double(
        journals.unbalanced_entries(get_posted_lines(open_books(spark, source)))
    )


def conversion_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted lines whose ledger and transaction amounts do not match at the recorded rate."""
    ledger = get_posted_lines(open_books(spark, source), ledger=True)
    return cast_decimals_to_double(journals.conversion_mismatches(ledger))


def control_total_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return headers of any status whose control totals do not match their line totals."""
    books = open_books(spark, source)
    headers = books.staged("journal_entry")
    lines = books.staged("journal_entry_line")
    return cast_decimals_to_double(journals.control_total_mismatches(headers, lines))


def reversal_link_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Return reversal links that are self-referencing, orphaned or missing their inverse link."""
    books = open_books(spark, source, current_versions=True)
    return journals.reversal_link_faults(books.staged("journal_entry"))


def sequence_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return gaps and duplicates in the journal sequence numbers of each ledger period."""
    return journals.sequence_gaps(open_books(spark, source).staged("journal_entry"))


def reconcile_periods(
    spark: SparkSession, source: Source, reports: Store | str
) -> DataFrame:
    """Return the months where the balances stored in ``reports`` do not match the journals."""
    stored_balances = as_store(reports).read(spark, publish.BALANCES)
    ledger = get_posted_lines(open_books(spark, source), ledger=True)
    return cast_decimals_to_double(
        reconciliation.reconcile_periods(ledger, stored_balances)
    )


def reconcile_budget(
    spark: SparkSession, source: Source, reports: Store | str
) -> DataFrame:
    """Return the keys where the budget report in ``reports`` does not match the source detail."""
    stored_budget = as_store(reports).read(spark, publish.BUDGET)
    books = open_budget_books(spark, source, by_tag=True)
    return cast_decimals_to_double(
        reconciliation.reconcile_budget(books, stored_budget)
    )


def multi_valued_budget_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return plan lines with multiple values for a tag type in the budget report's key."""
    return planning.multi_valued_budget_tags(
        open_budget_books(spark, source, by_tag=True)
    )


def fiscal_calendar_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return overlapping periods, plan/company schedule mismatches and misnumbered fiscal years."""
    return planning.fiscal_calendar_audit(open_budget_books(spark, source))


def diff_general_ledger(
    spark: SparkSession,
    source: Source,
    changes: Mapping[str, Any] = DEVELOPMENT_CHANGES,
) -> DataFrame:
    """Return the ledger rows that a settings change would add or remove."""
    books = open_books(spark, source)
    prod = general_ledger(books)
    dev = general_ledger(books.with_settings(**changes))
    return cast_decimals_to_double(diff_tables(prod, dev, ignore=["general_ledger_id"]))


def diff_ledger_by_period(
    spark: SparkSession,
    source: Source,
    changes: Mapping[str, Any] = DEVELOPMENT_CHANGES,
) -> DataFrame:
    """Return the monthly balances that a settings change would add or remove."""
    books = open_books(spark, source)
    builds = run_concurrently(
        spark,
        {
            "prod": lambda: build_balances_from_books(books),
            "dev": lambda: build_balances_from_books(books.with_settings(**changes)),
        },
    )
    return cast_decimals_to_double(
        diff_tables(**builds, ignore=["general_ledger_by_period_id"])
    )


def compare_stored_builds(
    spark: SparkSession,
    source: Store | str,
    development: Store | str,
    target: Target = None,
    reports: Sequence[str] = (publish.LEDGER, publish.BALANCES),
) -> DataFrame:
    """Compare the stored reports of a development build with those of the build in ``source``.

    No source table is read and neither build is modified. Rows are compared on the columns common
    to both builds, and rows found in only one build overwrite ``<report>_diff`` in the target.
    Added, removed and retyped columns are logged and overwrite ``<report>_column_diff``.
    """
    store = resolve_target_store(spark, target)

    def compare(report: str) -> DataFrame:
        prod, dev = (
            as_store(build).read(spark, report) for build in (source, development)
        )
        schema_diff = compare_schemas(prod, dev).filter(
            "prod_type IS DISTINCT FROM dev_type"
        )
        for column_change in store.write(
            f"{report}_column_diff", schema_diff
        ).collect():
            log.warning("%s: column %s was %s and is now %s", report, *column_change)
        row_diff = store.write(
            f"{report}_diff", diff_tables(prod, dev, [publish.LEDGER_MONTH])
        )
        return count_diff_rows(prod, dev, row_diff).select(
            lit(report).alias("report"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark, {name: partial(compare, name) for name in reports}
        ).values()
    )


def explain_column_changes(
    spark: SparkSession,
    source: Store | str,
    development: Store | str,
    report: str = publish.LEDGER,
    key: Sequence[str] = tuple(LINE_KEY),
) -> DataFrame:
    """Return a stored report's added, removed and changed columns, with affected row counts.

    ``source`` holds the report before the release. Rows are matched on the ``key`` columns within
    each connection. No source table is read and neither version is modified.
    """
    prod, dev = (as_store(build).read(spark, report) for build in (source, development))
    return count_column_changes(prod, dev, key)


def ledger_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw journal lines included in the general ledger and those excluded, by reason."""
    return cast_decimals_to_double(
        completeness.ledger_completeness(open_books(spark, source))
    )


def budget_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the budget amounts included in the budget report and those excluded, by reason."""
    return cast_decimals_to_double(
        completeness.budget_completeness(open_budget_books(spark, source))
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find null and orphaned foreign keys, which silently drop rows or labels from the reports."""
    return completeness.orphan_references(open_job_books(spark, source))


def unresolved_account_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return totals for postings to missing, ambiguous or retired accounts."""
    books = open_books(spark, source)
    ledger = get_posted_lines(books, ledger=True)
    accounts = books.staged("ledger_account")
    return cast_decimals_to_double(
        completeness.unresolved_account_postings(ledger, accounts)
    )


def unposted_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cancelled, errored and unposted entries by company, status and month."""
    return cast_decimals_to_double(
        completeness.unposted_backlog(open_books(spark, source))
    )


def late_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Run a cut-off test, reporting entries created after month-end close and the typical lag."""
    return forensic.late_postings(
        get_posted_entries(open_books(spark, source, current_versions=True))
    )


def entries_changed_after_posting(spark: SparkSession, source: Source) -> DataFrame:
    """Return field-level changes for entries edited, cancelled or deleted after posting."""
    books = open_books(spark, source)
    versions = books.landed("journal_entry")
    return forensic.entries_changed_after_posting(versions, is_posted(books.settings))


def double_booked_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return entries that duplicate an earlier entry under a new ID, such as a bill booked twice."""
    books = open_books(spark, source, current_versions=True)
    return forensic.double_booked_entries(get_posted_lines(books))


def missing_recurring_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months in which a recurring monthly entry is missing."""
    books = open_books(spark, source, current_versions=True)
    return forensic.missing_recurring_entries(get_posted_lines(books))


def first_digit_test(spark: SparkSession, source: Source) -> DataFrame:
    """Test leading digits against Benford's law to detect fabricated or rounded amounts."""
    return forensic.first_digit_test(get_posted_lines(open_books(spark, source)))


def amount_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted lines that are unusually large for their account, such as decimal point errors."""
    ledger = get_posted_lines(open_books(spark, source), ledger=True)
    return cast_decimals_to_double(forensic.amount_outliers(ledger))


def monetary_unit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return a deterministic audit sample of posted lines, weighted by amount."""
    ledger = get_posted_lines(
        open_books(spark, source, current_versions=True), ledger=True
    )
    return cast_decimals_to_double(forensic.monetary_unit_sample(ledger))
