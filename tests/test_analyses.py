"""Test analysis queries against hand-computed results."""

from datetime import date

import pytest

from tallymill.analyses import queries
from tallymill.settings import COST_CENTER, ORGANIZATION, SUPPLIER
from tests.support.checks import collect_sorted


def test_spend_counts_line_with_two_cost_centers_once(spark, small):
    tag_a = (COST_CENTER, "a")
    tag_b = (COST_CENTER, "b")
    small.entry(
        "e",
        "2025-01-15",
        ("6000", 30, [tag_b, tag_a]),
        ("6000", 10),
        ("1000", -40, [tag_a]),
    )
    small.line("e", "6000", 99, [tag_a], exclude_from_spend_report=True)
    spend_df = queries.spend_by_tag(spark, small.write(), [COST_CENTER])
    assert collect_sorted(spend_df, "tag_cell", "spend", "share") == [
        ("a | b", 30, 0.75),
        (None, 10, 0.25),
    ]


def test_tag_value_containing_separator_is_not_split(spark, small):
    separate_tags = [
        (ORGANIZATION, "East"),
        (ORGANIZATION, "West"),
        (ORGANIZATION, "West"),
    ]
    tags_with_separator = [(ORGANIZATION, "East | West")]
    small.entry(
        "e", "2025-01-15", ("6000", 1, separate_tags), ("6000", 2, tags_with_separator)
    )
    spend_df = queries.spend_for_tag_value(spark, small.write(), value="West")
    assert collect_sorted(spend_df, "line_count", "spend") == [(1, 1)]


def test_offsetting_postings_count_as_activity(spark, small):
    small.entry("may", "2025-05-20", ("1000", 5), ("6000", 7))
    small.entry("june", "2025-06-10", ("1000", 3), ("1000", -3))
    inactive_df = queries.inactive_accounts(spark, small.write(), date(2025, 6, 1))
    actual = collect_sorted(
        inactive_df, "ledger_account_id", "last_posting_date", "carried_balance"
    )
    assert actual == [("id-6000", date(2025, 5, 20), 7)]


def test_payments_settle_oldest_bills_first(spark, small):
    for day, amount in (
        ("01-10", -100),
        ("11-01", -50),
        ("12-01", -20),
        ("02-01", 120),
    ):
        small.entry(day, f"2025-{day}", ("2000", amount, [(SUPPLIER, "s")]))
    aging_df = queries.payables_aging(spark, small.write(), "2000")
    buckets = ["open_0_30", "open_31_60", "open_61_90", "open_over_90"]
    assert collect_sorted(aging_df, "billed", "paid", *buckets, "overpaid") == [
        (170, 120, 20, 30, 0, 0, 0)
    ]


def test_average_balance_includes_days_without_postings(spark, small):
    small.entry("in", "2025-04-11", ("1000", 300))
    small.entry("out", "2025-04-21", ("1000", -150))
    small.entry("only extends the ledger", "2025-05-02", ("6000", 1))
    monthly_df = queries.average_daily_balances(spark, small.write())
    actual = collect_sorted(
        monthly_df,
        "month(month)",
        "average_balance",
        "lowest_balance",
        "highest_balance",
    )
    assert actual == [(4, 150, 0, 300), (5, 150, 150, 150)]


def test_closing_entry_balances_and_credits_profit(spark, small):
    small.entry("e", "2025-03-01", ("4000", -100), ("6000", 30), ("1000", 70))
    closing_df = queries.closing_entries(spark, small.write())
    actual = collect_sorted(
        closing_df, "ledger_account_code", "debit_amount", "credit_amount"
    )
    assert actual == [("4000", 100, 0), ("6000", 0, 30), (None, 0, 70)]


def test_prior_year_income_is_reported_as_retained_earnings(spark, small):
    small.entry("old", "2024-12-31", ("1000", 100), ("4000", -100))
    small.entry("new", "2025-01-01", ("6000", 30), ("2000", -30))
    balance_sheet_df = queries.balance_sheet(spark, small.write())
    actual = collect_sorted(
        balance_sheet_df,
        "assets",
        "liabilities",
        "retained_earnings",
        "current_earnings",
    )
    assert actual == [(100, -30, -100, 30)]


def test_balances_are_translated_at_latest_rate_as_of_each_period(spark, small):
    eur_company = {"company_id": "south", "ledger_id": "south-actuals"}
    for entry_id, day in (
        ("cash", "2025-01-10"),
        ("rate", "2025-02-10"),
        ("more", "2025-03-10"),
    ):
        small.header(entry_id, day, **eur_company)
    small.line("cash", "1000", 100, currency_id="EUR")
    small.line("more", "1000", 20, currency_id="EUR")
    small.line("rate", "6000", 10, ledger_debit_amount=7)
    small.line("rate", "6000", -10, ledger_credit_amount=9)
    consolidated_df = queries.consolidated_balances(spark, small.write(), "USD")
    cash_df = consolidated_df.filter("ledger_account_code = '1000'")
    actual = collect_sorted(
        cash_df, "month(period_first_day)", "group_balance", "untranslated_series"
    )
    assert actual == [(1, 0, 1), (2, 125, 0), (3, 150, 0)]


def test_reversal_must_offset_every_account_of_original_entry(spark, small):
    small.entry(
        "original", "2025-01-15", ("6000", 10), ("2000", -10), ("6100", 5), ("1000", -5)
    )
    partial_reversal = [("6000", -10), ("2000", 10)]
    for entry_id, original_id, lines in (
        ("full", "original", [*partial_reversal, ("6100", -5), ("1000", 5.01)]),
        ("half", "original", partial_reversal),
        ("lost", "missing", partial_reversal),
    ):
        small.entry(
            entry_id, "2025-02-01", *lines, cancel_reverses_journal_entry_id=original_id
        )
    pairs_df = queries.reversal_pairs(spark, small.write())
    actual = collect_sorted(pairs_df, "reversal_entry_id", "fully_offset")
    assert actual == [("full", True), ("half", False), ("lost", None)]


def test_credits_are_allocated_to_debits_pro_rata(spark, small):
    small.entry(
        "e", "2025-01-15", ("6000", 30), ("6100", 10), ("1000", -8), ("2000", -32)
    )
    flows_df = queries.account_flows(spark, small.write())
    amounts = collect_sorted(
        flows_df, "concat(credit_account_code, '>', debit_account_code)", "amount"
    )
    expected = {"1000>6000": 6, "1000>6100": 2, "2000>6000": 24, "2000>6100": 8}
    assert dict(amounts) == pytest.approx(expected)
