"""Financial statements and account statements built from the general ledger."""

from datetime import date

from pyspark.sql import DataFrame

from tallymill.functions.accounts import ACCOUNT_CLASS, has_account_class
from tallymill.functions.amounts import sum_or_zero
from tallymill.functions.dates import day
from tallymill.functions.keys import listed
from tallymill.layout import ACCOUNT_KEY, FISCAL_PERIOD, FISCAL_YEAR
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_lookup
from tallymill.operators.ordered import with_running_total
from tallymill.reports.fiscal import get_company_schedules
from tallymill.sources.books import Books

_COMPANY_KEY = ["source_relation", "company_id", "ledger_currency_id"]

# The same period of the prior year starts 350-380 days earlier, allowing for 52- and 53-week years.
_PRIOR_YEAR_FRAME = "RANGE BETWEEN 380 PRECEDING AND 350 PRECEDING"


def trial_balance(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Compute opening balance, debits, credits and closing balance per ledger, book and account."""
    in_period = f"accounting_date >= {day(start)}"
    account_totals = aggregate(
        ledger.filter(f"accounting_date <= {day(end)}"),
        [
            "source_relation",
            "ledger_id",
            "book_code",
            "ledger_account_code",
            "ledger_currency_id",
        ],
        opening_balance=sum_or_zero("ledger_net_amount", f"NOT {in_period}"),
        debit_total=sum_or_zero("ledger_debit_amount", in_period),
        credit_total=sum_or_zero("ledger_credit_amount", in_period),
    )
    closing_balance = "opening_balance + debit_total - credit_total"
    return account_totals.selectExpr("*", f"{closing_balance} AS closing_balance")


def income_statement(ledger: DataFrame) -> DataFrame:
    """Compute income, expenses and profit per company and fiscal period.

    Also includes year-to-date profit and the profit for the same period of the prior year.
    """
    lines_with_period = ledger.filter("fiscal_schedule_id IS NOT NULL")
    period_totals = aggregate(
        lines_with_period.selectExpr("*", f"{ACCOUNT_CLASS} AS account_class"),
        [*_COMPANY_KEY, *FISCAL_PERIOD, "fiscal_month_start_date"],
        income=sum_or_zero("-ledger_net_amount", "account_class = 'income'"),
        expenses=sum_or_zero("ledger_net_amount", "account_class = 'expense'"),
        unclassified=sum_or_zero("ledger_net_amount", "account_class = 'unclassified'"),
    )
    schedule_key = listed([*_COMPANY_KEY, "fiscal_schedule_id"])
    order_by = "ORDER BY unix_date(fiscal_month_start_date)"
    ytd_window = f"PARTITION BY {schedule_key}, fiscal_year_name {order_by}"
    prior_year_window = f"PARTITION BY {schedule_key}, fiscal_posting_interval_id {order_by} {_PRIOR_YEAR_FRAME}"
    return period_totals.selectExpr("*", "income - expenses AS profit").selectExpr(
        "*",
        f"sum(profit) OVER ({ytd_window}) AS profit_year_to_date",
        f"sum(profit) OVER ({prior_year_window}) AS prior_year_profit",
    )


def balance_sheet(ledger: DataFrame, books: Books) -> DataFrame:
    """Compute each company's balance sheet at every fiscal year end, with debits positive.

    The ledger never closes income and expense accounts, so their prior-year balances are reported
    as retained earnings. Lines are pre-aggregated by day and account class before the fiscal year
    join.
    """
    daily_totals = aggregate(
        ledger.filter("accounting_date IS NOT NULL"),
        [*_COMPANY_KEY, "accounting_date", f"{ACCOUNT_CLASS} AS account_class"],
        amount="sum(ledger_net_amount)",
    )

    def sum_to_year_end(condition: str) -> str:
        return sum_or_zero(
            "amount", f"accounting_date <= fiscal_year_end_date AND {condition}"
        )

    is_earnings = "account_class IN ('income', 'expense')"
    return aggregate(
        _join_fiscal_years(daily_totals, books),
        [*_COMPANY_KEY, *FISCAL_YEAR, "fiscal_year_end_date"],
        assets=sum_to_year_end("account_class = 'asset'"),
        liabilities=sum_to_year_end("account_class = 'liability'"),
        equity=sum_to_year_end("account_class = 'equity'"),
        retained_earnings=sum_to_year_end(
            f"{is_earnings} AND accounting_date < fiscal_year_start_date"
        ),
        current_earnings=sum_to_year_end(
            f"{is_earnings} AND accounting_date >= fiscal_year_start_date"
        ),
        unclassified=sum_to_year_end("account_class = 'unclassified'"),
    )


def _join_fiscal_years(daily_totals: DataFrame, books: Books) -> DataFrame:
    """Join daily totals to every dated fiscal year in their company's schedule."""
    fiscal_years = books.staged("fiscal_year").filter(
        "fiscal_year_start_date IS NOT NULL AND fiscal_year_end_date IS NOT NULL"
    )
    daily_totals = join_lookup(
        daily_totals, get_company_schedules(books), "company_id", how="inner"
    )
    return join_lookup(daily_totals, fiscal_years, "fiscal_schedule_code", how="inner")


def closing_entries(ledger: DataFrame, books: Books) -> DataFrame:
    """Build one balanced entry per company, ledger and fiscal year to close income and expenses.

    The source system never posts closing entries, so its balances do not reset. The offsetting
    line for net income has ``is_retained_earnings`` set and a null account code. Lines are assigned
    by fiscal year start and end dates, so overlaps or gaps between periods have no effect.
    """
    closing_key = [*_COMPANY_KEY, "ledger_id", *FISCAL_YEAR]
    daily_totals = aggregate(
        ledger.filter(has_account_class("income", "expense")),
        [*_COMPANY_KEY, "ledger_id", "ledger_account_code", "accounting_date"],
        amount="sum(ledger_net_amount)",
    )
    earnings = _join_fiscal_years(daily_totals, books).filter(
        "accounting_date BETWEEN fiscal_year_start_date AND fiscal_year_end_date"
    )
    account_totals = aggregate(
        earnings, [*closing_key, "ledger_account_code"], net="sum(amount)"
    )
    double_entry_expr = """stack(2,
        ledger_account_code, false, -net,
        NULL, true, net
    ) AS (ledger_account_code, is_retained_earnings, amount)"""
    lines = aggregate(
        account_totals.selectExpr(*closing_key, double_entry_expr),
        [*closing_key, "ledger_account_code", "is_retained_earnings"],
        debit_amount="greatest(sum(amount), 0)",
        credit_amount="greatest(-sum(amount), 0)",
    )
    return lines.filter("debit_amount <> credit_amount")


def account_statement(ledger: DataFrame) -> DataFrame:
    """Return each dated line with its account's running balance. Scales to high-volume accounts."""
    order_by = ["accounting_date", "journal_entry_id", "journal_entry_line_index"]
    lines = ledger.filter("accounting_date IS NOT NULL").selectExpr(
        *ACCOUNT_KEY, *order_by, "ledger_net_amount"
    )
    return with_running_total(
        lines, ACCOUNT_KEY, order_by, "ledger_net_amount", "running_balance"
    )
