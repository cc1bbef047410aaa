"""Test analysis queries on small datasets with boundary cases and hand-computed results."""

from datetime import date

import pytest

from tallymill.analyses import queries
from tallymill.settings import COST_CENTER, CUSTOMER, PROJECT, SPEND_CATEGORY, SUPPLIER
from tests.support.checks import collect_sorted

SOUTH_COMPANY = {"company_id": "south", "ledger_id": "south-actuals"}


def test_postings_by_source_date_range_is_inclusive(spark, small):
    for day in ("2025-09-30", "2025-10-01", "2025-12-31", "2026-01-01", None):
        small.entry(
            str(day), day, ("6000", 10), ("6000", -3), journal_source_id="payables"
        )
    small.line("2025-10-01", "6000", 0, ledger_debit_amount=-1)
    assert collect_sorted(queries.postings_by_source(spark, small.write())) == [
        ("main", "north", "6000", "USD", "payables", 5, 2, 19, 6, 13)
    ]


def test_month_end_balances_include_balance_sheet_accounts_before_first_posting(
    spark, small
):
    small.entry("june", "2025-06-30", ("1000", 10), ("4000", -10))
    small.entry("july", "2025-07-01", ("1000", 5), ("2000", -5))
    result_df = queries.month_end_balances(spark, small.write())
    assert collect_sorted(result_df, "account_class", "ending_balance") == [
        ("asset", 10),
        ("liability", 0),
    ]


def test_activity_trend_returns_twelve_months_with_lookback_to_earlier_months(
    spark, small
):
    for day, amount in (("2024-01-10", 1), ("2024-02-10", 20), ("2025-01-10", 300)):
        small.entry(day, day, ("6000", amount), ("1000", -amount))
    columns = (
        "net_change",
        "previous_month_change",
        "previous_year_change",
        "trailing_12_months",
    )
    months = collect_sorted(
        queries.activity_trend(spark, small.write()), "period_first_day", *columns
    )
    assert len(months) == 12
    assert months[0] == (date(2024, 2, 1), 20, 1, None, 21)
    assert months[-1] == (date(2025, 1, 1), 300, 0, 1, 320)


def test_unbudgeted_spend_counts_zero_budgets_and_ignores_unassigned_budgets(
    spark, small
):
    small.plan("zero", "m1", ("6000", 5), ("6000", -5))
    small.plan("unassigned", "m2", ("6100", 9), company_id=None)
    small.entry("january", "2025-01-15", ("6000", 1))
    small.entry(
        "february", "2025-02-15", ("6000", 2), ("6100", -3), ("1000", 4), ("1000", -4)
    )
    result_df = queries.unbudgeted_spend(spark, small.write())
    assert collect_sorted(
        result_df, "ledger_account_id", "actual_amount", "never_budgeted"
    ) == [
        ("6000", 2, False),
        ("6100", -3, True),
    ]


def test_available_tag_types_preserves_case_and_counts_each_link_once(spark, small):
    small.line("e", "6000", 1, [("Team", "a"), ("Team", "a"), ("Team", "b")])
    small.tag("TEAM", "unused")
    for value in ("x", "y", None):
        small.add(
            "custom_worktag",
            id="c",
            worktag_code=value,
            configuration_code="Ad",
            value=value,
        )
    small.add("journal_entry_line_worktag", journal_entry_id="e", worktag_id="c")
    assert collect_sorted(
        queries.available_tag_types(spark, small.write()).drop("source_relation")
    ) == [
        (False, "TEAM", 1, 1, 0),
        (False, "Team", 2, 2, 3),
        (True, "Ad", 1, 2, 1),
    ]


def test_transaction_currency_totals_group_by_currency_without_conversion(spark, small):
    small.entry("e", "2025-01-15", ("6000", 10), ("6000", -4))
    small.line("e", "6000", 7, currency_id="EUR", ledger_debit_amount=700)
    small.entry("undated", None, ("6000", 1))
    result_df = queries.transaction_currency_totals(spark, small.write())
    assert collect_sorted(
        result_df, "currency_id", "month(month)", "debit_total", "net_total"
    ) == [
        ("EUR", 1, 7, 7),
        ("USD", 1, 10, 6),
        ("USD", None, 1, 1),
    ]


def test_budget_drilldown_lists_lines_where_variance_exceeds_threshold(spark, small):
    over_limit = [(COST_CENTER, "over")]
    at_limit = [(COST_CENTER, "at the limit")]
    small.plan("p", "m1", ("6000", 100, over_limit), ("6000", 100, at_limit))
    small.entry(
        "e",
        "2025-01-15",
        ("6000", 1200, over_limit),
        ("6000", -99, over_limit),
        ("6000", 1100, at_limit),
    )
    result_df = queries.budget_drilldown(spark, small.write())
    assert collect_sorted(
        result_df, "cost_center_reference_id", "actual_amount", "ledger_net_amount"
    ) == [
        ("over", 1101, -99),
        ("over", 1101, 1200),
    ]


def test_budget_and_balances_join_on_account_code_without_fan_out(spark, small):
    small.plan("january", "m1", ("6000", 100), ("6100", 5))
    small.plan("february", "m2", ("6000", 200))
    small.entry("outside the calendar", "2024-12-15", ("6000", 1))
    small.entry("e", "2025-01-15", ("6000", 30))
    small.line("e", "6000", 40, ledger_account_id="a second id")
    result_df = queries.budget_with_balances(spark, small.write())
    assert collect_sorted(
        result_df,
        "ledger_account_code",
        "budget_total",
        "actual_total",
        "latest_balance",
    ) == [
        ("6000", 300, 70, 71),
        ("6100", 5, 0, None),
    ]


def test_grouping_level_distinguishes_subtotals_from_null_values(spark, small):
    tags = [(COST_CENTER, "shop"), (SPEND_CATEGORY, "ink")]
    small.entry("e", "2025-01-15", ("6000", 10, tags), ("6000", 5), ("1000", -15))
    small.line("e", "6000", 99, exclude_from_spend_report=True)
    result_df = queries.spend_subtotals(spark, small.write())
    assert collect_sorted(result_df.groupBy("level").sum("spend")) == [
        (level, 15) for level in range(8)
    ]
    assert collect_sorted(
        result_df.filter("level IN (5, 7)"),
        "level",
        "cost_center",
        "entry_count",
        "spend",
    ) == [
        (5, "shop", 1, 10),
        (5, None, 1, 5),
        (7, None, 1, 15),
    ]


def test_top_suppliers_computes_share_of_total_positive_spend_and_breaks_ties_by_name(
    spark, small
):
    spend = {"z": 100, **dict.fromkeys("jihgfedcba", 10), "refunded": -50}
    lines = [("6000", amount, [(SUPPLIER, name)]) for name, amount in spend.items()]
    small.entry("e", "2025-01-15", *lines, ("6000", 999))
    rows = collect_sorted(
        queries.top_suppliers(spark, small.write()),
        "position",
        "supplier",
        "cumulative_share",
    )
    assert "".join(supplier for _, supplier, _ in rows) == "zabcdefghi"
    assert (rows[0][2], rows[-1][2]) == (0.5, 0.95)


def test_tag_coverage_counts_lines_and_deduplicates_tag_values(spark, small):
    tag_a, tag_b = ("Team", "a"), ("TEAM", "b")
    small.entry(
        "e",
        "2025-01-15",
        ("6000", 1, [tag_a, tag_a]),
        ("6000", 1, [tag_a, tag_b]),
        *[("6000", 1)] * 2,
    )
    small.entry(
        "draft", "2025-01-15", ("6000", 1, [tag_a]), journal_entry_status="DRAFT"
    )
    small.plan("p", "m1", ("6000", 1, [tag_b]))
    assert collect_sorted(
        queries.tag_coverage(spark, small.write()).drop("source_relation")
    ) == [
        ("actual", "team", 4, 2, 1, 0.5),
        ("budget", "team", 1, 1, 0, 1),
    ]


def test_frequent_tag_pairs_require_minimum_support_of_half_a_percent(spark, small):
    for names, count in (("ab", 2), ("acc", 1), ("a", 397)):
        for _ in range(count):
            small.line("e", "6000", 1, [("T", name) for name in names])
    assert collect_sorted(queries.approx_frequent_tag_pairs(spark, small.write())) == [
        ("main", "T:a", "T:b", 2)
    ]


def test_full_year_outlook_uses_budget_for_current_period(spark, small):
    for month in (5, 6, 7):
        small.plan(f"p{month}", f"m{month}", ("6000", 100))
    small.entry("may", "2025-05-31", ("6000", 130))
    small.entry("june", "2025-06-01", ("6000", 999))
    result_df = queries.full_year_outlook(spark, small.write())
    assert collect_sorted(result_df, *result_df.columns[-5:]) == [
        (130, 200, 300, 330, 30)
    ]


def test_project_budget_usage_includes_postings_of_any_date_in_budget_currency(
    spark, small
):
    project_tags = [(PROJECT, "bridge")]
    small.plan(
        "lifetime", None, ("6000", 150, project_tags), (None, 50, project_tags), year=0
    )
    small.plan("yearly", "m1", ("6000", 999, project_tags))
    small.entry("long ago", "2019-01-01", ("6000", 50, project_tags))
    small.entry("shared", "2025-01-15", ("6000", 7, [*project_tags, (PROJECT, "road")]))
    small.entry("in euros", "2025-01-15", ("6000", 8, project_tags), **SOUTH_COMPANY)
    assert collect_sorted(queries.project_budget_usage(spark, small.write())) == [
        ("main", "bridge", "USD", 200, 50, 150, 0.25)
    ]


def test_budget_pairing_leaves_rows_unmatched_when_only_one_side_has_the_tag(
    spark, small
):
    category_tag = (SPEND_CATEGORY, "ink")
    small.plan("p", "m1", ("6000", 100, [category_tag]))
    small.entry("e", "2025-01-15", ("6000", 10, [category_tag, (COST_CENTER, "shop")]))
    assert collect_sorted(
        queries.budget_pairing_by_tag(spark, small.write()).drop("source_relation")
    ) == [
        ("cost_center_reference_id", 0, 1, 1, 0),
        ("none", 1, 0, 0, 1),
        ("region_reference_id", 1, 0, 0, 1),
        ("revenue_category_id", 1, 0, 0, 1),
        ("spend_category_id", 1, 0, 0, 1),
    ]


def test_trial_balance_carries_forward_prior_years_and_excludes_later_years(
    spark, small
):
    amounts = {
        "2024-12-31": 1,
        "2025-01-01": 20,
        "2025-12-31": -300,
        "2026-01-01": 4000,
        None: 5,
    }
    for day, amount in amounts.items():
        small.entry(str(day), day, ("6000", amount), ("1000", -amount))
    result_df = queries.trial_balance(spark, small.write())
    assert collect_sorted(
        result_df, "ledger_account_code", *result_df.columns[-4:]
    ) == [
        ("1000", -1, 300, 20, 279),
        ("6000", 1, 20, 300, -279),
    ]


def test_income_statement_includes_year_to_date_and_prior_year_amounts(spark, small):
    fiscal_year = {
        "fiscal_schedule_id": "cal",
        "fiscal_schedule_code": "CAL",
        "fiscal_year_name": "FY24",
    }
    small.add("fiscal_year", **fiscal_year)
    small.period("m2", date(2024, 2, 1), date(2024, 2, 29), year="FY24")
    small.entry("last year", "2024-02-10", ("4000", -7))
    small.entry(
        "january", "2025-01-10", ("4000", -100), ("6000", 30), ("9", 5), ("1000", 65)
    )
    small.entry("february", "2025-02-10", ("6100", 20))
    result_df = queries.income_statement(spark, small.write())
    assert collect_sorted(result_df, *result_df.columns[-7:]) == [
        (date(2024, 2, 1), 7, 0, 0, 7, 7, None),
        (date(2025, 1, 1), 100, 30, 5, 70, 70, None),
        (date(2025, 2, 1), 0, 20, 0, -20, 50, 7),
    ]


def test_receivables_aging_applies_receipts_fifo_per_customer(spark, small):
    amounts_by_day = {"10-01": 100, "10-02": 20, "11-30": 3, "12-01": 0.4, "12-31": -90}
    for day, amount in amounts_by_day.items():
        small.entry(day, f"2025-{day}", ("11110", amount, [(CUSTOMER, "slow")]))
    small.entry("advance", "2025-06-01", ("11110", -5, [(CUSTOMER, "eager")]))
    small.entry("next year", "2026-01-01", ("11110", -30, [(CUSTOMER, "slow")]))
    result_df = queries.receivables_aging(spark, small.write())
    assert collect_sorted(result_df, *result_df.columns[-8:]) == [
        ("eager", 0, 5, 0, 0, 0, 0, 5),
        ("slow", 123.4, 90, 0.4, 3, 20, 10, 0),
    ]


def test_intercompany_postings_match_within_one_cent_tolerance(spark, small):
    for month, counterparty_amount in ((1, -9.99), (2, -9.98)):
        small.entry(f"north {month}", f"2025-0{month}-15", ("1000", 77))
        small.line(f"north {month}", "1000", 10, line_company_id="south")
        small.header(f"south {month}", f"2025-0{month}-20", **SOUTH_COMPANY)
        small.line(
            f"south {month}", "2000", counterparty_amount, line_company_id="north"
        )
        small.line(f"south {month}", "2000", 88, line_company_id="south")
    result_df = queries.intercompany_mismatches(spark, small.write())
    assert collect_sorted(result_df, "month(month)", *result_df.columns[-4:]) == [
        (1, 10, -9.99, 0.01, True),
        (2, 10, -9.98, 0.02, False),
    ]


def test_implied_exchange_rate_is_weighted_by_amount_and_excludes_revaluations(
    spark, small
):
    small.entry("e", "2025-01-15", ("6000", 5))
    small.line(
        "e", "6000", 10, currency_id="EUR", ledger_debit_amount=20, currency_rate=2
    )
    small.line(
        "e", "2000", -30, currency_id="EUR", ledger_credit_amount=30, currency_rate=0
    )
    small.line(
        "e", "2000", 0, currency_id="EUR", ledger_debit_amount=9, currency_rate=9
    )
    assert collect_sorted(queries.implied_exchange_rates(spark, small.write())) == [
        ("main", "EUR", "USD", date(2025, 1, 15), 2, 1.25, 2, 2)
    ]


def test_currency_revaluation_uses_last_rate_of_the_year(spark, small):
    for day, account_code, amount, ledger_amount in (
        ("2025-03-01", "1000", 100, 110),
        ("2025-06-30", "1000", 0, 4),
        ("2025-12-31", "6000", 10, 12),
        ("2026-01-01", "6000", 10, 50),
    ):
        small.header(day, day)
        small.line(
            day,
            account_code,
            amount,
            currency_id="EUR",
            ledger_debit_amount=ledger_amount,
        )
    result_df = queries.currency_revaluation(spark, small.write())
    assert collect_sorted(result_df, *result_df.columns[-5:]) == [
        (100, 114, date(2025, 12, 31), 1.2, 6)
    ]


@pytest.mark.parametrize("calendar_fault", ["overlap", "gap"])
def test_closing_entries_count_revenue_once_despite_period_overlap_or_gap(
    spark, small, calendar_fault
):
    if calendar_fault == "overlap":
        small.period("extra", date(2025, 1, 10), date(2025, 1, 20))
    else:
        del small.pending["fiscal_period"][0]
    small.entry("sale", "2025-01-15", ("4000", -100), ("1000", 100))
    small.entry("no such year", "2026-01-01", ("4000", -7))
    result_df = queries.closing_entries(spark, small.write())
    assert collect_sorted(result_df, *result_df.columns[-4:]) == [
        ("4000", False, 100, 0),
        (None, True, 0, 100),
    ]


def test_closing_retained_earnings_match_balance_sheet_current_earnings(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    group_keys = [
        "source_relation",
        "company_id",
        "ledger_currency_id",
        "fiscal_year_name",
    ]
    closing_df = queries.closing_entries(spark, data_dir).filter("is_retained_earnings")
    closing_df = (
        closing_df.selectExpr(*group_keys, "debit_amount - credit_amount AS net")
        .groupBy(group_keys)
        .sum("net")
    )
    earnings_df = queries.balance_sheet(spark, data_dir).filter("current_earnings <> 0")
    retained_earnings = collect_sorted(
        closing_df.filter("abs(`sum(net)`) > 1e-6"), *group_keys, "round(`sum(net)`, 4)"
    )
    assert retained_earnings == collect_sorted(
        earnings_df, *group_keys, "current_earnings"
    )


def test_cash_flow_statement_includes_only_entries_with_cash_lines(spark, small):
    small.entry("loan", "2025-01-05", ("10100", 1000), ("26000", -1000))
    small.entry("machine", "2025-01-06", ("13000", 300), ("10100", -300))
    small.entry("on credit", "2025-02-01", ("6000", 50), ("2000", -50))
    small.entry("transfer", "2025-03-01", ("10110", 70), ("10100", -70))
    small.entry("unbalanced", "2025-03-02", ("2000", 50), ("10100", -52))
    result_df = queries.cash_flow_statement(spark, small.write())
    assert collect_sorted(result_df, *result_df.columns[3:]) == [
        (date(2025, 1, 1), 0, 0, -300, 1000, 0, 700, 700),
        (date(2025, 3, 1), 700, -50, 0, 0, -2, -52, 648),
    ]


def test_payments_match_open_bills_fifo_per_reference(spark, small):
    for entry_id, day, amount, reference in (
        ("bill 1", 10, -100, "r"),
        ("bill 2", 20, -50, "r"),
        ("pay 1", 5, 60, "r"),
        ("pay 2", 25, 70, "r"),
        ("other case", 26, 9, "R"),
        ("blank bill", 1, -3, ""),
        ("blank pay", 2, 3, ""),
    ):
        small.entry(
            entry_id,
            f"2025-01-{day:02d}",
            ("20110", amount),
            external_reference_id=reference,
        )
    result_df = queries.match_payments_to_bills(spark, small.write())
    assert result_df.columns == [
        *("source_relation", "company_id", "ledger_currency_id", "ledger_account_code"),
        *(
            "external_reference_id",
            "bill_entry_id",
            "payment_entry_id",
            "amount",
            "days_to_pay",
        ),
    ]
    assert collect_sorted(result_df, *result_df.columns[-4:]) == [
        ("bill 1", "pay 1", 60, -5),
        ("bill 1", "pay 2", 40, 15),
        ("bill 2", "pay 2", 30, 5),
        ("bill 2", None, 20, None),
        ("blank bill", None, 3, None),
        (None, "blank pay", 3, None),
        (None, "other case", 9, None),
    ]
