"""Group reporting: intercompany matching, exchange rates, translation and revaluation."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tallymill.functions.accounts import has_account_class
from tallymill.functions.amounts import CENT, is_finite, ratio, sum_or_zero
from tallymill.functions.dates import ACCOUNTING_MONTH, day
from tallymill.layout import ACCOUNT_KEY, SERIES_KEY
from tallymill.operators.frames import aggregate
from tallymill.reports.balances import monthly_activity, compute_monthly_balances
from tallymill.reports.ledger import materialize_aggregates

_CURRENCY_PAIR = ["source_relation", "currency_id", "ledger_currency_id"]

_IS_FOREIGN = "currency_id <> ledger_currency_id"
_HAS_IMPLIED_RATE = f"{_IS_FOREIGN} AND net_amount <> 0 AND ledger_net_amount <> 0"

# Lines with the same signs can be pre-aggregated without changing any implied rate.
_AMOUNT_SIGN_EXPRS = [
    "sign(net_amount) AS net_sign",
    "sign(ledger_net_amount) AS ledger_net_sign",
]
_NET_AMOUNTS = ["net_amount", "ledger_net_amount"]


def intercompany_mismatches(ledger: DataFrame, tolerance: Decimal = CENT) -> DataFrame:
    """Reconcile monthly postings per company pair, flagging whether they net to zero."""
    intercompany_lines = ledger.filter(
        "company_id <> '' AND line_company_id <> '' AND company_id <> line_company_id"
    )
    pair_totals = aggregate(
        intercompany_lines,
        [
            "source_relation",
            "least(company_id, line_company_id) AS company_a",
            "greatest(company_id, line_company_id) AS company_b",
            "currency_id",
            f"{ACCOUNTING_MONTH} AS month",
        ],
        booked_by_a=sum_or_zero("net_amount", "company_id < line_company_id"),
        booked_by_b=sum_or_zero("net_amount", "company_id > line_company_id"),
        difference=sum_or_zero("net_amount"),
    )
    return pair_totals.selectExpr("*", f"abs(difference) <= {tolerance} AS is_matched")


def implied_exchange_rates(ledger: DataFrame) -> DataFrame:
    """Compute amount-weighted daily rates, in ledger currency per unit of transaction currency."""
    valid_rate_expr = (
        f"if(currency_rate > 0 AND {is_finite('currency_rate')}, currency_rate, NULL)"
    )
    return _daily_rates(
        ledger,
        lowest_recorded_rate=f"min({valid_rate_expr})",
        highest_recorded_rate=f"max({valid_rate_expr})",
    )


def _daily_rates(ledger: DataFrame, **extra_aggs: str) -> DataFrame:
    return aggregate(
        ledger.filter(f"accounting_date IS NOT NULL AND {_HAS_IMPLIED_RATE}"),
        [*_CURRENCY_PAIR, "accounting_date"],
        line_count="count(*)",
        implied_rate=ratio("sum(abs(ledger_net_amount))", "sum(abs(net_amount))"),
        **extra_aggs,
    )


def consolidated_balances(ledger: DataFrame, group_currency: str) -> DataFrame:
    """Consolidate all companies' month-end balances by account code at implied exchange rates."""
    # Only lines with an implied rate need daily granularity. Pre-aggregate the rest by month.
    date_expr = f"if({_HAS_IMPLIED_RATE}, accounting_date, {ACCOUNTING_MONTH}) AS accounting_date"
    group_keys = [
        *SERIES_KEY,
        "ledger_account_code",
        "currency_id",
        date_expr,
        *_AMOUNT_SIGN_EXPRS,
    ]
    totals = materialize_aggregates(ledger, group_keys, *_NET_AMOUNTS)
    balances = compute_monthly_balances(monthly_activity(totals))
    return translate_balances(balances, _daily_rates(totals), group_currency)


def translate_balances(
    balances: DataFrame, rates: DataFrame, group_currency: str
) -> DataFrame:
    """Translate monthly balances to the group currency at closing rates and sum by account code.

    A series with no currency, or with no rate available yet, is counted but not translated.
    """
    totals = aggregate(
        balances,
        [
            "source_relation",
            "ledger_account_code",
            "period_first_day",
            "ledger_currency_id",
        ],
        balance="sum(period_ending_balance)",
        series="count(*)",
    )
    closing_rates = _closing_rates(rates.filter(col("currency_id") == group_currency))
    join_condition = expr(
        """source_relation = rate_connection AND ledger_currency_id = rate_currency
        AND period_first_day >= from_month AND coalesce(period_first_day < until_month, true)"""
    )
    rate = when(col("ledger_currency_id") == group_currency, 1.0).otherwise(col("rate"))
    # Sum translated amounts as decimals so that the total does not depend on row order.
    translated_balance_expr = f"CAST({ratio('balance', 'rate')} AS decimal(38,10))"
    return aggregate(
        totals.join(closing_rates, join_condition, "left").withColumn("rate", rate),
        ["source_relation", "ledger_account_code", "period_first_day"],
        group_balance=f"round({sum_or_zero(translated_balance_expr)}, 2)",
        translated_series=sum_or_zero("series", "rate IS NOT NULL"),
        untranslated_series=sum_or_zero("series", "rate IS NULL"),
    )


def _closing_rates(rates: DataFrame) -> DataFrame:
    """Return each month's last rate, effective until the next month that has a rate."""
    monthly_rates = aggregate(
        rates,
        [
            "source_relation AS rate_connection",
            "ledger_currency_id AS rate_currency",
            f"{ACCOUNTING_MONTH} AS from_month",
        ],
        rate="max_by(implied_rate, accounting_date)",
    )
    currency_window = "PARTITION BY rate_connection, rate_currency ORDER BY from_month"
    return monthly_rates.selectExpr(
        "*", f"lead(from_month) OVER ({currency_window}) AS until_month"
    )


def currency_revaluation(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute the unrealized gain or loss on foreign-currency assets and liabilities."""
    foreign_totals = materialize_aggregates(
        ledger.filter(f"accounting_date <= {day(as_of)} AND {_IS_FOREIGN}"),
        [
            *ACCOUNT_KEY,
            "ledger_account_type",
            "currency_id",
            "accounting_date",
            *_AMOUNT_SIGN_EXPRS,
        ],
        *_NET_AMOUNTS,
    )
    foreign_balances = aggregate(
        foreign_totals.filter(has_account_class("asset", "liability")),
        [*ACCOUNT_KEY, "currency_id"],
        foreign_balance="sum(net_amount)",
        booked_balance="sum(ledger_net_amount)",
    )
    closing_rates = aggregate(
        _daily_rates(foreign_totals),
        _CURRENCY_PAIR,
        rate_date="max(accounting_date)",
        closing_rate="max_by(implied_rate, accounting_date)",
    )
    return foreign_balances.join(closing_rates, _CURRENCY_PAIR, "left").selectExpr(
        *foreign_balances.columns,
        "rate_date",
        "closing_rate",
        "round(double(foreign_balance) * closing_rate - double(booked_balance), 4) AS adjustment",
    )
