"""Account activity analyses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallymill.functions.accounts import (
    ACCOUNT_CLASS,
    BALANCE_SHEET_CLASSES,
    has_account_class,
)
from tallymill.functions.amounts import sum_or_zero
from tallymill.functions.dates import ACCOUNTING_MONTH, day
from tallymill.functions.keys import listed
from tallymill.layout import ACCOUNT_KEY, SERIES_KEY
from tallymill.operators.frames import aggregate
from tallymill.reports.balances import SERIES_KEY_EXPRS


def postings_by_source(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Aggregate postings by account and journal source over an inclusive date range."""
    postings = aggregate(
        ledger.filter(f"accounting_date BETWEEN {day(start)} AND {day(end)}"),
        [*ACCOUNT_KEY, "journal_source_id"],
        line_count="count(*)",
        entry_count="count(DISTINCT journal_entry_id)",
        debit_total=sum_or_zero("ledger_debit_amount"),
        credit_total=sum_or_zero("ledger_credit_amount"),
    )
    return postings.selectExpr("*", "debit_total - credit_total AS net_total")


def transaction_currency_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate each account's monthly activity by transaction currency."""
    monthly_totals = aggregate(
        ledger,
        [
            "source_relation",
            "company_id",
            "ledger_account_code",
            "currency_id",
            f"{ACCOUNTING_MONTH} AS month",
        ],
        line_count="count(*)",
        debit_total=sum_or_zero("debit_amount"),
        credit_total=sum_or_zero("credit_amount"),
    )
    return monthly_totals.selectExpr("*", "debit_total - credit_total AS net_total")


def month_end_balances(
    balances: DataFrame,
    month: date,
    account_classes: Sequence[str] = BALANCE_SHEET_CLASSES,
) -> DataFrame:
    """Return one month's closing balances, by default for balance-sheet accounts only."""
    closing_balances = balances.filter(
        f"period_first_day = {day(month.replace(day=1))}"
    )
    return closing_balances.filter(has_account_class(*account_classes)).selectExpr(
        *SERIES_KEY,
        "company_name",
        "ledger_account_code",
        "ledger_account_name",
        f"{ACCOUNT_CLASS} AS account_class",
        "period_ending_balance AS ending_balance",
    )


def activity_trend(balances: DataFrame, months: int = 12) -> DataFrame:
    """Return the latest months of each expense series with prior-month and prior-year values.

    The balances have a row for every month, so a row offset equals a month offset.
    """
    series_window = f"PARTITION BY {listed(SERIES_KEY)} ORDER BY period_first_day"
    trend = balances.filter(has_account_class("expense")).selectExpr(
        *SERIES_KEY,
        "ledger_account_code",
        "period_first_day",
        "period_net_change AS net_change",
        f"lag(period_net_change) OVER ({series_window}) AS previous_month_change",
        f"lag(period_net_change, 12) OVER ({series_window}) AS previous_year_change",
        f"sum(period_net_change) OVER ({series_window} ROWS 11 PRECEDING) AS trailing_12_months",
        f"lead(period_first_day, {months}) OVER ({series_window}) IS NULL AS is_recent",
    )
    return trend.filter("is_recent").drop("is_recent")


def inactive_accounts(ledger: DataFrame, month: date) -> DataFrame:
    """Return series with no lines in ``month``, with their last posting date and carried balance.

    Reads journal lines rather than balances, because offsetting postings still count as activity.
    """
    month_start = day(month.replace(day=1))
    is_before_month = f"accounting_date < {month_start}"
    series_activity = aggregate(
        ledger,
        SERIES_KEY_EXPRS,
        lines_in_month=f"count_if({ACCOUNTING_MONTH} = {month_start})",
        last_posting_date=f"max(if({is_before_month}, accounting_date, NULL))",
        carried_balance=sum_or_zero("ledger_net_amount", is_before_month),
    )
    return series_activity.filter("lines_in_month = 0").drop("lines_in_month")
