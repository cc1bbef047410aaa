"""Treasury analyses: average daily balances, payables aging and receivables aging."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.accounts import has_account_class
from tallymill.functions.amounts import ratio, sum_or_zero
from tallymill.functions.dates import day, months_spanning
from tallymill.functions.keys import listed
from tallymill.layout import ACCOUNT_KEY
from tallymill.operators.frames import aggregate
from tallymill.session import materialize
from tallymill.settings import CUSTOMER, SUPPLIER, tag_column

# Minimum age in days for each aging bucket, in ascending order.
AGING_BUCKETS = {"open_0_30": 0, "open_31_60": 31, "open_61_90": 61, "open_over_90": 91}


def average_daily_balances(ledger: DataFrame) -> DataFrame:
    """Compute monthly average, minimum and maximum end-of-day balances of assets and liabilities.

    A balance is constant between posting dates. These intervals are split at month boundaries and
    weighted by their length, which avoids generating rows for days without postings.
    """
    # Other accounts are only needed to find the ledger's last month; collapse to one row per day.
    account_expr = f"if({has_account_class('asset', 'liability')}, struct({listed(ACCOUNT_KEY)}), NULL)"
    daily_changes = aggregate(
        ledger.filter("accounting_date IS NOT NULL"),
        [f"{account_expr} AS account", "accounting_date"],
        change="sum(ledger_net_amount)",
    )
    daily_changes = materialize(daily_changes, "daily-changes")
    end_date = aggregate(
        daily_changes, [], horizon="last_day(max(accounting_date))"
    ).scalar()
    account_window = "OVER (PARTITION BY account ORDER BY accounting_date)"
    intervals = (
        daily_changes.filter("account IS NOT NULL")
        .withColumn("horizon", end_date)
        .selectExpr(
            "account",
            "accounting_date AS first_day",
            f"coalesce(lead(accounting_date) {account_window} - 1, horizon) AS final_day",
            f"sum(change) {account_window} AS balance",
        )
    )
    overlap_days = (
        "datediff(least(final_day, last_day(month)), greatest(first_day, month)) + 1"
    )
    days_in_month = "dayofmonth(last_day(month))"
    # Only an account's first month can have days outside any interval. Their balance is 0.
    initial_balance = f"if(sum({overlap_days}) < {days_in_month}, 0, NULL)"
    monthly_balances = aggregate(
        intervals.selectExpr(
            "*", f"explode({months_spanning('first_day', 'final_day')}) AS month"
        ),
        ["account", "month"],
        average_balance=ratio(f"sum(balance * ({overlap_days}))", days_in_month),
        lowest_balance=f"least(min(balance), {initial_balance})",
        highest_balance=f"greatest(max(balance), {initial_balance})",
    )
    return monthly_balances.selectExpr("account.*", *monthly_balances.columns[1:])


def payables_aging(ledger: DataFrame, account_code: str, as_of: date) -> DataFrame:
    """Compute open payables by supplier and aging bucket. Invoices credit the account."""
    party_expr = f"{tag_column(SUPPLIER)} AS supplier"
    return _compute_aging(ledger, account_code, as_of, party_expr, "-ledger_net_amount")


def receivables_aging(ledger: DataFrame, account_code: str, as_of: date) -> DataFrame:
    """Compute open receivables by customer and aging bucket. Invoices debit the account."""
    party_expr = f"{tag_column(CUSTOMER)} AS customer"
    return _compute_aging(ledger, account_code, as_of, party_expr, "ledger_net_amount")


def _compute_aging(
    ledger: DataFrame, account_code: str, as_of: date, party_expr: str, amount_expr: str
) -> DataFrame:
    """Compute open amounts per counterparty and aging bucket, applying payments in FIFO order.

    With FIFO, the open amount of invoices beyond a given age is their total minus all payments,
    floored at zero. This avoids sorting or matching individual invoices.
    """
    lines = ledger.filter(col("ledger_account_code") == account_code).selectExpr(
        "source_relation",
        "company_id",
        "ledger_currency_id",
        party_expr,
        f"datediff({day(as_of)}, accounting_date) AS age",
        f"{amount_expr} AS amount",
    )
    group_key = lines.drop("age", "amount").columns
    ages = list(AGING_BUCKETS.values())
    totals = aggregate(
        lines.filter("age >= 0"),
        group_key,
        paid=sum_or_zero("-amount", "amount < 0"),
        **{
            f"billed_{age}": sum_or_zero("amount", f"amount > 0 AND age >= {age}")
            for age in ages
        },
    )
    unpaid = [*(f"greatest(billed_{age} - paid, 0)" for age in ages), "0"]
    return totals.selectExpr(
        *group_key,
        "billed_0 AS billed",
        "paid",
        *(
            f"{unpaid[i]} - {unpaid[i + 1]} AS {name}"
            for i, name in enumerate(AGING_BUCKETS)
        ),
        "greatest(paid - billed_0, 0) AS overpaid",
    )
