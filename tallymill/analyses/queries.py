"""End-to-end analysis queries that read source tables and return amounts as doubles.

Each query builds only the parts of the ledger it needs. To run the same analysis on stored
reports, call the function that the query wraps.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill import settings
from tallymill.analyses import (
    activity,
    budgets,
    cash,
    consolidation,
    estimates,
    flows,
    reversals,
    spend,
    statements,
    tagging,
    treasury,
)
from tallymill.layout import SERIES_KEY
from tallymill.operators.frames import cast_decimals_to_double
from tallymill.reports import budget
from tallymill.reports.balances import build_balances_from_books, ledger_by_period
from tallymill.reports.fiscal import assign_fiscal_period
from tallymill.reports.ledger import (
    materialize_aggregates,
    get_posted_entries,
    get_posted_lines,
)
from tallymill.reports.queries import open_budget_books
from tallymill.reports.tags import build_tag_lookup
from tallymill.sources.books import Source, open_job_books, open_books

# Default query parameters.
YEAR_START = date(2025, 1, 1)
MID_YEAR = date(2025, 6, 15)
LAST_QUARTER_START = date(2025, 10, 1)
YEAR_END = date(2025, 12, 31)
GROUP_CURRENCY = "AVL"
PAYABLES_ACCOUNT = "20110"
RECEIVABLES_ACCOUNT = "11110"
ORGANIZATION_NAME = "Upland"
ALLOCATION_SOURCE = "allocations"


def _ledger(
    spark: SparkSession, source: Source, **lookups: bool | Sequence[str]
) -> DataFrame:
    """Posted lines with their ledger currency and any further lookups."""
    return get_posted_lines(open_books(spark, source), ledger=True, **lookups)


def postings_by_source(
    spark: SparkSession,
    source: Source,
    start: date = LAST_QUARTER_START,
    end: date = YEAR_END,
) -> DataFrame:
    """Aggregate postings by account and journal source over a date range."""
    return cast_decimals_to_double(
        activity.postings_by_source(_ledger(spark, source), start, end)
    )


def transaction_currency_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Each account's monthly activity in transaction currency."""
    return cast_decimals_to_double(
        activity.transaction_currency_totals(
            get_posted_lines(open_books(spark, source))
        )
    )


def month_end_balances(
    spark: SparkSession, source: Source, month: date = MID_YEAR
) -> DataFrame:
    """Return each balance-sheet account's closing balance for the given month."""
    balances = build_balances_from_books(open_books(spark, source))
    return cast_decimals_to_double(activity.month_end_balances(balances, month))


def activity_trend(spark: SparkSession, source: Source, months: int = 12) -> DataFrame:
    """Return each expense account's activity trend over the ledger's most recent months."""
    balances = build_balances_from_books(open_books(spark, source))
    return cast_decimals_to_double(activity.activity_trend(balances, months))


def inactive_accounts(
    spark: SparkSession, source: Source, month: date = MID_YEAR
) -> DataFrame:
    """Return accounts with no postings in a month, with their last activity and carried balance."""
    return cast_decimals_to_double(
        activity.inactive_accounts(_ledger(spark, source), month)
    )


def spend_by_tag(
    spark: SparkSession,
    source: Source,
    tag_types: Sequence[str] = (
        settings.COST_CENTER,
        settings.PROJECT,
        settings.CAMPAIGN,
    ),
) -> DataFrame:
    """Break down spend by tag value for the given tag types."""
    ledger = _ledger(spark, source, account=True, tags=tag_types)
    return cast_decimals_to_double(spend.spend_by_tag(ledger, tag_types))


def spend_for_tag_value(
    spark: SparkSession,
    source: Source,
    tag_type: str = settings.ORGANIZATION,
    value: str = ORGANIZATION_NAME,
) -> DataFrame:
    """Return monthly spend for lines whose tags include the given value."""
    books = open_books(spark, source)
    ledger = spend.filter_lines_by_tag(
        _ledger(spark, books, account=True), books, tag_type, value
    )
    return cast_decimals_to_double(spend.monthly_spend(ledger))


def spend_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly spend with subtotals by company, cost center and spend category."""
    tag_types = [settings.COST_CENTER, settings.SPEND_CATEGORY]
    return cast_decimals_to_double(
        spend.spend_subtotals(_ledger(spark, source, account=True, tags=tag_types))
    )


def top_suppliers(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return each company's top suppliers and spend concentration per year."""
    ledger = _ledger(spark, source, account=True, tags=[settings.SUPPLIER])
    return cast_decimals_to_double(spend.top_suppliers(ledger, top))


def available_tag_types(spark: SparkSession, source: Source) -> DataFrame:
    """List the tag types in the data and how often journals use each."""
    books = open_books(spark, source)
    tag_links = books.staged("journal_entry_line_worktag")
    return tagging.available_tag_types(build_tag_lookup(books), tag_links)


def tag_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the coverage of each tag type on postings and plans."""
    return tagging.tag_coverage(open_job_books(spark, source))


def approx_frequent_tag_pairs(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find tags that frequently co-occur on a line, as candidates for default tagging rules."""
    tag_links = open_books(spark, source).staged("journal_entry_line_worktag")
    return tagging.frequent_tag_pairs(tag_links, min_share)


def budget_status(
    spark: SparkSession, source: Source, as_of: date = MID_YEAR
) -> DataFrame:
    """Report which accounts are over or under budget for the current period and year to date."""
    report = budget.build_current_year_budget_report(
        open_budget_books(spark, source), as_of
    )
    return cast_decimals_to_double(budgets.budget_status(report, as_of))


def unbudgeted_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return activity in accounts and periods that have no budget."""
    report = budget.budget_vs_actuals(open_budget_books(spark, source))
    return cast_decimals_to_double(budgets.unbudgeted_spend(report))


def full_year_outlook(
    spark: SparkSession, source: Source, as_of: date = MID_YEAR
) -> DataFrame:
    """Compare each account's fiscal-year forecast with its annual budget."""
    report = budget.build_current_year_budget_report(
        open_budget_books(spark, source), as_of
    )
    return cast_decimals_to_double(budgets.full_year_outlook(report, as_of))


def budget_drilldown(
    spark: SparkSession, source: Source, min_variance: int = 1000
) -> DataFrame:
    """Return the journal lines for overspent rows in the tagged budget report."""
    books = open_budget_books(spark, source, by_tag=True)
    return cast_decimals_to_double(budgets.budget_drilldown(books, min_variance))


def budget_with_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Join each account's budget totals to its latest ledger balance."""
    books = open_budget_books(spark, source).with_settings(budget_tag_types=())
    group_keys = [*SERIES_KEY, "ledger_account_code", "accounting_date"]
    daily_totals = materialize_aggregates(
        _ledger(spark, books), group_keys, "ledger_net_amount"
    )
    report = budget.build_budget_actual_totals(
        books, assign_fiscal_period(daily_totals, books)
    )
    return cast_decimals_to_double(
        budgets.budget_with_balances(report, ledger_by_period(daily_totals))
    )


def project_budget_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare lifetime project budgets with each project's total postings."""
    books = open_books(spark, source)
    ledger = _ledger(spark, books, tags=[settings.PROJECT])
    return cast_decimals_to_double(budgets.project_budget_usage(books, ledger))


def budget_pairing_by_tag(
    spark: SparkSession,
    source: Source,
    candidates: Sequence[str] = (
        *settings.STANDARD_SETTINGS.budget_tag_types,
        settings.REGION,
    ),
) -> DataFrame:
    """Measure how adding each candidate tag type to the key affects budget-to-actuals matching."""
    books = open_budget_books(spark, source).with_settings(budget_tag_types=candidates)
    budget_actuals = budget.build_budget_actual_totals(books)
    return budgets.budget_pairing_by_tag(
        budget_actuals, budget.get_budget_tag_columns(books.settings)
    )


def trial_balance(
    spark: SparkSession, source: Source, start: date = YEAR_START, end: date = YEAR_END
) -> DataFrame:
    """Return each account's opening balance, debits, credits and closing balance."""
    return cast_decimals_to_double(
        statements.trial_balance(_ledger(spark, source), start, end)
    )


def income_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Build each company's income statement per fiscal period."""
    ledger = _ledger(spark, source, account=True, fiscal=True)
    return cast_decimals_to_double(statements.income_statement(ledger))


def balance_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Build each company's balance sheet at every fiscal year end."""
    books = open_books(spark, source)
    return cast_decimals_to_double(
        statements.balance_sheet(_ledger(spark, books, account=True), books)
    )


def closing_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Generate the journal lines to close each fiscal year's income and expense accounts."""
    books = open_books(spark, source)
    return cast_decimals_to_double(
        statements.closing_entries(_ledger(spark, books, account=True), books)
    )


def cash_flow_statement(
    spark: SparkSession,
    source: Source,
    cash_codes: Sequence[str] = ("101",),
    investing_codes: Sequence[str] = ("13",),
    financing_codes: Sequence[str] = ("26", "30"),
) -> DataFrame:
    """Return each company's monthly cash balances and operating, investing and financing flows.

    Accounts are classified by prefix match against each category's codes.
    """
    prefixes = {
        "cash": cash_codes,
        "investing": investing_codes,
        "financing": financing_codes,
    }
    return cast_decimals_to_double(
        cash.cash_flow_statement(_ledger(spark, source), prefixes)
    )


def account_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's postings with a running balance."""
    return cast_decimals_to_double(statements.account_statement(_ledger(spark, source)))


def average_daily_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly average, min and max end-of-day balance of assets and liabilities."""
    return cast_decimals_to_double(
        treasury.average_daily_balances(_ledger(spark, source, account=True))
    )


def payables_aging(
    spark: SparkSession,
    source: Source,
    account: str = PAYABLES_ACCOUNT,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Return outstanding payables by supplier and bill age."""
    ledger = _ledger(spark, source, tags=[settings.SUPPLIER])
    return cast_decimals_to_double(treasury.payables_aging(ledger, account, as_of))


def receivables_aging(
    spark: SparkSession,
    source: Source,
    account: str = RECEIVABLES_ACCOUNT,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Return outstanding receivables by customer and bill age."""
    ledger = _ledger(spark, source, tags=[settings.CUSTOMER])
    return cast_decimals_to_double(treasury.receivables_aging(ledger, account, as_of))


def match_payments_to_bills(
    spark: SparkSession,
    source: Source,
    receivables: str = RECEIVABLES_ACCOUNT,
    payables: str = PAYABLES_ACCOUNT,
) -> DataFrame:
    """Match payments to bills, reporting days to pay and any unpaid or unapplied amounts."""
    ledger = _ledger(spark, open_books(spark, source, current_versions=True))
    return cast_decimals_to_double(
        cash.match_payments_to_bills(ledger, receivables, payables)
    )


def intercompany_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether intercompany postings net to zero for each company pair."""
    ledger = get_posted_lines(open_books(spark, source))
    return cast_decimals_to_double(consolidation.intercompany_mismatches(ledger))


def implied_exchange_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Derive daily exchange rates from posted lines, since the source has no rate table."""
    return consolidation.implied_exchange_rates(_ledger(spark, source))


def consolidated_balances(
    spark: SparkSession, source: Source, currency: str = GROUP_CURRENCY
) -> DataFrame:
    """Consolidate all companies' month-end balances by account in the group currency."""
    return cast_decimals_to_double(
        consolidation.consolidated_balances(_ledger(spark, source), currency)
    )


def currency_revaluation(
    spark: SparkSession, source: Source, as_of: date = YEAR_END
) -> DataFrame:
    """Compare foreign-currency assets and liabilities at the closing rate with their book value."""
    ledger = _ledger(spark, source, account=True)
    return cast_decimals_to_double(consolidation.currency_revaluation(ledger, as_of))


def reversal_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Match each reversing entry to its original and check whether they net to zero."""
    books = open_books(spark, source)
    return cast_decimals_to_double(
        reversals.reversal_pairs(get_posted_lines(books), get_posted_entries(books))
    )


def reversal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace reversal chains of any length back to the original entry."""
    books = open_books(spark, source, current_versions=True)
    return reversals.reversal_chains(books.staged("journal_entry"))


def linked_entry_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group linked bills, payments, corrections and reversals into business transactions."""
    books = open_books(spark, source, current_versions=True)
    return reversals.linked_entry_groups(books.staged("journal_entry"))


def account_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate money flows by account pair to help identify unusual pairings."""
    return flows.account_flows(_ledger(spark, source))


def reciprocal_cost_allocation(
    spark: SparkSession, source: Source, allocation_source: str = ALLOCATION_SOURCE
) -> DataFrame:
    """Allocate service center costs to final centers, accounting for reciprocal services."""
    books = open_books(spark, source)
    ledger = _ledger(spark, books, account=True)
    return flows.reciprocal_cost_allocation(ledger, books, allocation_source)


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of absolute posting amounts per account, to set materiality thresholds."""
    return estimates.amount_quantiles(_ledger(spark, source))


def approx_distinct_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct entry count for each account, per year and overall."""
    return estimates.distinct_entries(get_posted_lines(open_books(spark, source)))
