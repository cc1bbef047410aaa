"""The budget vs. actuals report: plan and ledger amounts compared by fiscal period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallymill.functions.amounts import (
    signed_amount,
    sum_or_zero,
    variance,
    variance_ratio,
)
from tallymill.functions.dates import day
from tallymill.functions.keys import blank_as_null, listed, quoted, surrogate_key
from tallymill.layout import (
    BUDGET_ACCOUNT,
    BUDGET_KEY,
    BUDGET_LABEL_COLUMNS,
    BUDGET_PERIOD_COLUMNS,
    FISCAL_PERIOD,
    PLAN_KEY,
    PLAN_LINE_KEY,
)
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import join_lookup
from tallymill.reports import dimensions
from tallymill.reports.fiscal import build_fiscal_period_detail, get_plan_periods
from tallymill.reports.ledger import get_posted_lines
from tallymill.reports.tags import with_journal_tags, with_plan_tags
from tallymill.session import materialize
from tallymill.settings import Settings, tag_columns
from tallymill.sources.books import Books

# Placeholder company name for budget rows without a company.
UNASSIGNED = "Unassigned"

# Join key from a plan to its fiscal period.
PLAN_PERIOD_KEY = ["fiscal_posting_interval_id", "plan_year"]

# Ledger line columns retained in addition to the report key.
LINE_DETAIL_COLUMNS = [
    "journal_entry_id",
    "journal_entry_line_index",
    "accounting_date",
    "ledger_net_amount",
]


def get_budget_tag_columns(settings: Settings) -> list[str]:
    """Return the tag columns in the budget report's key."""
    return list(tag_columns(settings.budget_tag_types))


def build_plan_lines(books: Books, tag_types: Sequence[str] = ()) -> DataFrame:
    """Return plan lines with a signed ``budget_amount`` and one value for each given tag type."""
    lines = books.staged("business_plan_entry_line").selectExpr(
        *PLAN_LINE_KEY,
        "ledger_account_id",
        "worktag_ids",
        f"{signed_amount('debit_amount', 'credit_amount')} AS budget_amount",
    )
    return with_plan_tags(lines, books, tag_types)


def plans(books: Books) -> DataFrame:
    """Return each plan's header attributes: company, currency, year and posting interval."""
    return books.staged("business_plan_detail").selectExpr(
        *PLAN_KEY,
        "company_id",
        "currency_id",
        "plan_year",
        "fiscal_time_interval_id AS fiscal_posting_interval_id",
    )


def assign_budget_periods(books: Books) -> DataFrame:
    """Assign each plan line to its fiscal period.

    Summary lines without an account and lifetime project plans are excluded, since the report is
    grouped by account and period. Plans without a company are kept so budget totals stay complete.
    """
    lines = build_plan_lines(books, books.settings.budget_tag_types)
    budget_lines = lines.filter("ledger_account_id IS NOT NULL").join(
        plans(books), PLAN_KEY
    )
    return join_lookup(
        budget_lines, get_plan_periods(books), *PLAN_PERIOD_KEY, how="inner"
    ).selectExpr(
        "source_relation",
        "business_plan_detail_id",
        "business_plan_detail_index",
        "business_plan_entry_line_index",
        *BUDGET_KEY[1:],
        *map(quoted, get_budget_tag_columns(books.settings)),
        "budget_amount",
    )


def assign_actual_periods(books: Books, ledger: DataFrame | None = None) -> DataFrame:
    """Map ledger lines that have an account code and a fiscal period to the budget report's key.

    Pass a ``ledger`` with fiscal columns to reuse one that is already built. Any budget tag
    columns missing from it are looked up.
    """
    tag_types = books.settings.budget_tag_types
    if ledger is None:
        ledger = get_posted_lines(books, ledger=True, fiscal=True, tags=tag_types)
    eligible_lines = ledger.filter(
        "ledger_account_code IS NOT NULL AND fiscal_schedule_id IS NOT NULL"
    )
    lines = with_journal_tags(eligible_lines, books, tag_types)
    detail_columns = [name for name in lines.columns if name in LINE_DETAIL_COLUMNS]
    return lines.selectExpr(
        "source_relation",
        blank_as_null("company_id"),
        "ledger_account_code AS ledger_account_id",
        "nullif(ledger_currency_id, '') AS currency_id",
        *FISCAL_PERIOD,
        *map(blank_as_null, get_budget_tag_columns(books.settings)),
        *detail_columns,
    )


def get_budget_amounts(books: Books) -> DataFrame:
    """Return the report key and ``budget_amount`` of each plan line assigned to a period."""
    tags = get_budget_tag_columns(books.settings)
    return assign_budget_periods(books).selectExpr(
        "source_relation",
        blank_as_null("company_id"),
        "ledger_account_id",
        blank_as_null("currency_id"),
        *FISCAL_PERIOD,
        *map(blank_as_null, tags),
        "budget_amount",
    )


def union_budget_actuals(budget: DataFrame, actuals: DataFrame) -> DataFrame:
    """Union budget rows and period-assigned actuals, leaving the other side's amount null."""
    key = [quoted(name) for name in budget.columns if name != "budget_amount"]
    return union_by_name(
        [budget, actuals.selectExpr(*key, "ledger_net_amount AS actual_amount")]
    )


def aggregate_budget_actuals(sides: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum budget and actuals per key. A missing side is 0; the flags distinguish it from a real 0.

    A single aggregation over the union replaces two aggregations and a full outer join, and
    matches null keys without a null-safe join condition.
    """
    return aggregate(
        sides,
        key,
        has_budget="count(budget_amount) > 0",
        has_actuals="count(actual_amount) > 0",
        budget_amount=sum_or_zero("budget_amount"),
        actual_amount=sum_or_zero("actual_amount"),
    )


def build_budget_actual_totals(
    books: Books, ledger: DataFrame | None = None
) -> DataFrame:
    """Build the budget report's keys, flags and period amounts, without labels."""
    combined = union_budget_actuals(
        get_budget_amounts(books), assign_actual_periods(books, ledger)
    )
    return aggregate_budget_actuals(
        combined, [*BUDGET_KEY, *get_budget_tag_columns(books.settings)]
    )


def label_budget_rows(totals: DataFrame, books: Books) -> DataFrame:
    """Add company, account, currency and period labels."""
    accounts = dimensions.get_unambiguous_accounts(books.staged("ledger_account"))
    accounts = accounts.withColumnRenamed("ledger_account_code", "ledger_account_id")
    df = join_lookup(
        totals, dimensions.get_company_labels(books.staged("company")), "company_id"
    )
    df = join_lookup(df, accounts, "ledger_account_id")
    df = join_lookup(df, build_fiscal_period_detail(books), *FISCAL_PERIOD)
    return dimensions.with_currency_code(df, books, "currency").withColumns(
        {
            "has_company": expr("company_id IS NOT NULL"),
            "company_name": expr(
                f"if(company_id IS NULL, '{UNASSIGNED}', company_name)"
            ),
        }
    )


def with_fiscal_year_to_date(df: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Add fiscal year-to-date totals. Each window partition has one row per period."""
    ytd_window = f"""OVER (
        PARTITION BY {listed([*BUDGET_ACCOUNT, "fiscal_year_name", *tags])}
        ORDER BY fiscal_month_start_date NULLS LAST, fiscal_schedule_id, fiscal_posting_interval_id
        ROWS UNBOUNDED PRECEDING)"""
    budget_ytd = f"sum(budget_amount) {ytd_window}"
    actual_ytd = f"sum(actual_amount) {ytd_window}"
    return df.selectExpr(
        "*",
        f"{budget_ytd} AS budget_amount_year_to_date",
        f"{actual_ytd} AS actual_amount_year_to_date",
        f"{variance(budget_ytd, actual_ytd)} AS variance_amount_year_to_date",
    )


def budget_vs_actuals(books: Books, ledger: DataFrame | None = None) -> DataFrame:
    """Return one report row per key with a budget or actuals. Periods with neither are omitted.

    Currency is part of the key, so amounts in different currencies are never compared.
    """
    if not books.settings.budget_report:
        raise ValueError(
            "the budget report needs both fiscal_calendar and business_plans"
        )
    tags = get_budget_tag_columns(books.settings)
    report = label_budget_rows(build_budget_actual_totals(books, ledger), books)
    report = with_fiscal_year_to_date(report, tags).selectExpr(
        "*",
        f"{surrogate_key([*BUDGET_KEY, *tags])} AS budget_vs_actuals_id",
        f"{variance('budget_amount', 'actual_amount')} AS variance_amount",
        f"{variance_ratio('budget_amount', 'actual_amount')} AS variance_percent",
    )
    available_columns = set(report.columns)
    column_order = [*BUDGET_LABEL_COLUMNS, *tags, *BUDGET_PERIOD_COLUMNS]
    return report.selectExpr(
        *(quoted(name) for name in column_order if name in available_columns)
    )


def build_current_year_budget_report(books: Books, as_of: date) -> DataFrame:
    """Build the report for the fiscal years containing ``as_of``, without computing other years.

    Years are matched by name within a connection, consistent with the year-to-date totals.
    """
    current_periods = build_fiscal_period_detail(books).filter(
        f"""{day(as_of)} BETWEEN fiscal_year_start_date AND fiscal_year_end_date
        OR {day(as_of)} BETWEEN fiscal_month_start_date AND fiscal_month_end_date"""
    )
    year_names = current_periods.select("source_relation", "fiscal_year_name")
    periods = join_lookup(
        books.unrounded("fiscal_period"),
        year_names,
        "fiscal_year_name",
        how="left_semi",
    )
    periods = materialize(periods, "running-years")
    date_range = periods.selectExpr(
        "min(fiscal_month_start_date)", "max(fiscal_month_end_date)"
    ).first()

    books = books.with_landed(fiscal_period=periods)
    ledger = get_posted_lines(
        books, ledger=True, fiscal=True, tags=books.settings.budget_tag_types
    )
    return budget_vs_actuals(
        books, ledger.filter(col("accounting_date").between(*date_range))
    )
