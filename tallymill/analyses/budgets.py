"""Budget report analyses: status, unbudgeted spend, outlook and drill-down to postings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallymill.functions.amounts import ratio, sum_or_zero, variance
from tallymill.functions.dates import day
from tallymill.functions.keys import quoted
from tallymill.layout import (
    ACCOUNT_KEY,
    BUDGET_ACCOUNT,
    BUDGET_KEY,
    FISCAL_YEAR,
    PLAN_KEY,
    RESERVED_COLUMNS,
)
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import broadcast_if_small, join_null_safe
from tallymill.reports import budget
from tallymill.session import materialize
from tallymill.settings import PROJECT, tag_column
from tallymill.sources.books import Books


def budget_status(report: DataFrame, as_of: date) -> DataFrame:
    """Return each budgeted account's over/under status for the ``as_of`` period and year to date.

    Debits are positive on every account. ``over`` is therefore unfavourable for both income and
    expenses, and income that exceeds its plan is ``under``.
    """

    def status_expr(variance_col: str) -> str:
        return f"CASE sign({variance_col}) WHEN 1 THEN 'over' WHEN -1 THEN 'under' ELSE 'on budget' END"

    is_current_period = (
        f"{day(as_of)} BETWEEN fiscal_month_start_date AND fiscal_month_end_date"
    )
    return report.filter(
        f"has_budget AND has_company AND {is_current_period}"
    ).selectExpr(
        *BUDGET_KEY,
        *_quoted_tag_columns(report),
        "budget_amount",
        "actual_amount",
        "variance_amount",
        f"{status_expr('variance_amount')} AS period_status",
        "variance_amount_year_to_date",
        f"{status_expr('variance_amount_year_to_date')} AS year_to_date_status",
    )


def unbudgeted_spend(report: DataFrame) -> DataFrame:
    """Return unbudgeted activity, flagging accounts that the company never budgets."""
    account_window = "PARTITION BY ledger_account_id, company_id, source_relation"
    return (
        report.selectExpr(
            "*", f"NOT bool_or(has_budget) OVER ({account_window}) AS never_budgeted"
        )
        .filter("NOT has_budget AND actual_amount <> 0")
        .selectExpr(
            *BUDGET_KEY,
            *_quoted_tag_columns(report),
            "ledger_account_name",
            "actual_amount",
            "never_budgeted",
        )
    )


def _quoted_tag_columns(report: DataFrame) -> list[str]:
    return [quoted(name) for name in report.columns if name not in RESERVED_COLUMNS]


def full_year_outlook(report: DataFrame, as_of: date) -> DataFrame:
    """Forecast each account's year as actuals for completed periods plus the remaining budget."""
    is_current_year = (
        f"{day(as_of)} BETWEEN fiscal_year_start_date AND fiscal_year_end_date"
    )
    is_completed = f"coalesce(fiscal_month_end_date < {day(as_of)}, false)"
    annual_totals = aggregate(
        report.filter(f"has_company AND {is_current_year}"),
        [*BUDGET_ACCOUNT, *FISCAL_YEAR],
        actual_to_date=sum_or_zero("actual_amount", is_completed),
        remaining_budget=sum_or_zero("budget_amount", f"NOT {is_completed}"),
        annual_budget=sum_or_zero("budget_amount"),
    )
    outlook_expr = "actual_to_date + remaining_budget"
    return annual_totals.selectExpr(
        "*",
        f"{outlook_expr} AS outlook",
        f"{outlook_expr} - annual_budget AS outlook_variance",
    )


def budget_drilldown(books: Books, min_variance: int = 1000) -> DataFrame:
    """Return the journal lines for each budget row overspent by more than ``min_variance``."""
    join_keys = [*BUDGET_KEY, *budget.get_budget_tag_columns(books.settings)]
    actual_lines = materialize(budget.assign_actual_periods(books), "placed-actuals")
    budget_actuals = budget.aggregate_budget_actuals(
        budget.union_budget_actuals(budget.get_budget_amounts(books), actual_lines),
        join_keys,
    )
    overspent = budget_actuals.filter(
        f"has_actuals AND {variance('budget_amount', 'actual_amount')} > {min_variance}"
    )
    overspent = broadcast_if_small(materialize(overspent, "overspent"))
    return join_null_safe(actual_lines, overspent, join_keys).selectExpr(
        *map(quoted, join_keys),
        "budget_amount",
        "actual_amount",
        *budget.LINE_DETAIL_COLUMNS,
    )


def budget_with_balances(report: DataFrame, balances: DataFrame) -> DataFrame:
    """Join each account's budget and actual totals across all periods to its latest balance.

    Fiscal periods and calendar months may not align, so both reports are first aggregated to one
    row per account.
    """
    join_keys = ["source_relation", "company_id", "ledger_account_code", "currency_id"]
    account_totals = aggregate(
        report.withColumnRenamed("ledger_account_id", "ledger_account_code"),
        join_keys,
        budget_total="sum(budget_amount)",
        actual_total="sum(actual_amount)",
    )
    series_balances = aggregate(
        balances,
        [*ACCOUNT_KEY, "ledger_account_id"],
        balance="max_by(period_ending_balance, period_first_day)",
    )
    latest_balances = aggregate(
        series_balances.withColumnRenamed("ledger_currency_id", "currency_id"),
        join_keys,
        latest_balance="sum(balance)",
    )
    return join_null_safe(account_totals, latest_balances, join_keys, "left")


def project_budget_usage(books: Books, ledger: DataFrame) -> DataFrame:
    """Compare lifetime project budgets, which have no fiscal year, with their total postings."""
    project_expr = f"{tag_column(PROJECT)} AS project"
    lifetime_plans = budget.plans(books).filter("plan_year = 0")
    budgets = aggregate(
        budget.build_plan_lines(books, [PROJECT]).join(lifetime_plans, PLAN_KEY),
        ["source_relation", project_expr, "currency_id"],
        budget_amount="sum(budget_amount)",
    )
    postings = aggregate(
        ledger,
        ["source_relation", project_expr, "ledger_currency_id AS currency_id"],
        posted="sum(ledger_net_amount)",
    )
    join_keys = ["source_relation", "project", "currency_id"]
    actual_expr = "coalesce(posted, 0)"
    return budgets.join(postings, join_keys, "left").selectExpr(
        *join_keys,
        "budget_amount",
        f"{actual_expr} AS actual_amount",
        f"budget_amount - {actual_expr} AS remaining",
        f"{ratio(actual_expr, 'budget_amount')} AS used_ratio",
    )


def budget_pairing_by_tag(
    budget_actuals: DataFrame, candidate_cols: Sequence[str]
) -> DataFrame:
    """Compute budget-to-actuals match rates with no tag in the key and with each candidate alone.

    ``budget_actuals`` is keyed by all candidate tag columns, so one scan of the lines covers every
    candidate.
    """
    map_entries = ", ".join(
        f"'{column}', {quoted(column)}" for column in candidate_cols
    )
    match_flags = aggregate(
        budget_actuals.selectExpr(
            "*", f"explode(map('none', NULL, {map_entries})) AS (candidate, tag_value)"
        ),
        [*BUDGET_KEY, "candidate", "tag_value"],
        has_budget="bool_or(has_budget)",
        has_actuals="bool_or(has_actuals)",
    )
    return aggregate(
        match_flags,
        ["source_relation", "candidate"],
        paired_rows="count_if(has_budget AND has_actuals)",
        budget_only_rows="count_if(NOT has_actuals)",
        actual_only_rows="count_if(NOT has_budget)",
        paired_share="count_if(has_budget AND has_actuals) / count(*)",
    )
