from tallymill import Books, Settings
from tallymill.reports.queries import ledger_by_period, monthly_activity
from tests.support.checks import configured, collect_sorted

AMOUNT_COLUMNS = [
    "period_beginning_balance",
    "period_net_change",
    "period_ending_balance",
]


def test_balances_carry_forward_through_months_without_activity(spark, small):
    small.entry("in", "2025-01-31", ("1000", 100))
    small.entry("out", "2025-04-01", ("1000", -30))
    small.entry("other", "2025-03-10", ("6000", 5))
    balances_df = ledger_by_period(spark, small.write())
    assert collect_sorted(
        balances_df, "ledger_account_code", "month(period_first_day)", *AMOUNT_COLUMNS
    ) == [
        ("1000", 1, 0, 100, 100),
        ("1000", 2, 100, 0, 100),
        ("1000", 3, 100, 0, 100),
        ("1000", 4, 100, -30, 70),
        ("6000", 1, 0, 0, 0),
        ("6000", 2, 0, 0, 0),
        ("6000", 3, 0, 5, 5),
        ("6000", 4, 5, 0, 5),
    ]


def test_balances_are_grouped_by_currency_including_null(spark, small):
    small.add("currency", id="EUR", currency_code="euro")
    for amount, ledger_id in ((1, "north-actuals"), (2, "south-actuals"), (4, None)):
        small.entry(f"e{amount}", "2025-01-15", ("1000", amount), ledger_id=ledger_id)
    balances_df = ledger_by_period(
        spark, Books(spark, small.write(), Settings(currency_table=True))
    )
    rows = collect_sorted(
        balances_df,
        "ledger_currency_id",
        "ledger_currency_code",
        "period_ending_balance",
    )
    assert rows == [("EUR", "euro", 2), ("USD", None, 1), (None, None, 4)]


def test_series_labels_are_null_when_lines_have_conflicting_values(spark, small):
    small.header("e")
    small.line("e", "6000", 1, ledger_account_id="shared")
    small.line("e", "6100", 2, ledger_account_id="shared")
    balances_df = ledger_by_period(spark, small.write())
    label_columns = [
        "ledger_account_code",
        "ledger_account_name",
        "ledger_account_type",
    ]
    assert collect_sorted(balances_df, *label_columns, "period_net_change") == [
        (None, None, "Expense", 3)
    ]


def test_undated_lines_create_a_series_without_affecting_balances(spark, small):
    small.entry("undated", None, ("1000", 100), ("6000", 100))
    assert ledger_by_period(spark, small.write()).count() == 0
    small.entry("dated", "2025-01-15", ("1000", 1))
    balances_df = ledger_by_period(spark, small.write())
    assert collect_sorted(balances_df, "ledger_account_code", *AMOUNT_COLUMNS) == [
        ("1000", 0, 1, 1),
        ("6000", 0, 0, 0),
    ]


def test_empty_company_id_is_treated_as_null(spark, small):
    small.entry("blank", "2025-01-15", ("1000", 1), company_id="")
    small.entry("null", "2025-01-15", ("1000", 2), company_id=None)
    balances_df = ledger_by_period(spark, small.write())
    assert collect_sorted(balances_df, "company_id", "period_net_change") == [(None, 3)]


def test_no_month_is_dropped_when_dst_skips_midnight_at_month_start(spark, small):
    small.entry("first", "2023-10-01", ("1000", 1))
    small.entry("last", "2024-01-01", ("1000", 1))
    with configured(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        months = collect_sorted(
            ledger_by_period(spark, small.write()), "month(period_first_day)"
        )
    assert months == [(1,), (10,), (11,), (12,)]


def test_monthly_activity_has_one_row_per_series_and_non_null_month(spark, small):
    small.entry("january", "2025-01-15", ("6000", 1))
    small.line("january", "6100", 2, ledger_account_id="id-6000")
    small.entry("february", "2025-02-15", ("6000", 4))
    small.entry("undated", None, ("6000", 8))
    activity_df = monthly_activity(spark, small.write())
    assert collect_sorted(
        activity_df,
        "month(period_first_day)",
        "ledger_account_code",
        "period_net_change",
    ) == [
        (1, None, 3),
        (2, "6000", 4),
    ]
