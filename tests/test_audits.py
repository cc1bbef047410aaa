"""Test that each audit detects injected errors and accepts valid boundary cases."""

from datetime import date

from tallymill import Books, Settings
from tallymill.audits import planning, queries, reconciliation
from tallymill.reports.queries import budget_vs_actuals_by_tag, ledger_by_period
from tallymill.settings import COST_CENTER
from tests.support.checks import collect_sorted


def test_unbalanced_entries_allows_one_cent_tolerance(spark, small):
    small.entry("one", "2025-01-15", ("6000", 100.01), ("1000", -100))
    small.entry("two", "2025-01-15", ("6000", 100.02), ("1000", -100))
    small.entry("two currencies", "2025-01-15", ("6000", 100))
    small.line("two currencies", "1000", -100, currency_id="EUR", credit_amount=90)
    findings_df = queries.unbalanced_entries(spark, small.write())
    assert collect_sorted(
        findings_df, "journal_entry_id", "check_type", "difference"
    ) == [
        ("two", "ledger currency", 0.02),
        ("two", "transaction currency", 0.02),
    ]


def test_conversion_tolerance_is_five_percent_capped_at_1000_and_skips_revaluations(
    spark, small
):
    small.header("e")
    for amount, ledger_amount in (
        (100, 104),
        (100, 106),
        (1_000_000, 1_001_001),
        (0, 500),
    ):
        small.line("e", "6000", amount, ledger_debit_amount=ledger_amount)
    findings_df = queries.conversion_mismatches(spark, small.write())
    rows = collect_sorted(findings_df, "ledger_debit_amount", "debit_difference")
    assert rows == [(106, 6), (1_001_001, 1001)]


def test_stored_balances_reconcile_until_source_journals_change(spark, small, tmp_path):
    small.entry("kept", "2025-01-15", ("1000", 10))
    small.entry(
        "only a preview", "2025-03-15", ("1000", 3), journal_entry_status="UNPOSTED"
    )
    preview_books = Books(
        spark, small.write(), Settings(posted_statuses=["POSTED", "UNPOSTED"])
    )
    ledger_by_period(spark, preview_books, tmp_path)
    assert queries.reconcile_periods(spark, preview_books, tmp_path).count() == 0

    small.entry("late", "2025-01-20", ("1000", 5))
    small.entry("undated", None, ("1000", 100))
    findings_df = queries.reconcile_periods(spark, small.write(), tmp_path)
    assert collect_sorted(
        findings_df, "month(period_first_day)", "detail_net_change", "failure_reason"
    ) == [
        (1, 15, reconciliation.ROLLUP_MISMATCH),
        (3, None, reconciliation.ROLLUP_WITHOUT_DETAIL),
        (None, 100, reconciliation.DETAIL_WITHOUT_ROLLUP),
    ]


def test_stored_budget_report_is_reconciled_per_key(spark, small, tmp_path):
    small.plan("p", "m1", ("6000", 10), ("6100", 10))
    small.entry(
        "only a preview", "2025-01-15", ("1000", 3), journal_entry_status="UNPOSTED"
    )
    preview_books = Books(spark, small.write(), Settings(posted_statuses=["UNPOSTED"]))
    budget_vs_actuals_by_tag(spark, preview_books, tmp_path)

    small.plan("addition", "m1", ("6000", 1))
    small.entry("late", "2025-01-15", ("6000", 2), ("6100", 2), ("2000", 0))
    findings_df = queries.reconcile_budget(spark, small.write(), tmp_path)
    assert collect_sorted(findings_df, "ledger_account_id", "failure_reason") == [
        ("1000", reconciliation.ONLY_IN_REPORT),
        ("2000", reconciliation.ONLY_IN_SOURCE),
        ("6000", reconciliation.BUDGET_MISMATCH),
        ("6100", reconciliation.ACTUALS_MISMATCH),
    ]


def test_multi_valued_budget_tags_counts_distinct_values(spark, small):
    tag_a = (COST_CENTER, "a")
    tag_b = (COST_CENTER, "b")
    small.plan(
        "p", "m1", ("6000", 1, [tag_a, tag_a]), ("6000", 1, [tag_b, tag_a, tag_a])
    )
    findings_df = queries.multi_valued_budget_tags(spark, small.write())
    assert collect_sorted(
        findings_df, "business_plan_entry_line_index", "distinct_worktag_values"
    ) == [(1, 2)]


def test_fiscal_calendar_audit_reports_each_violation_once(spark, small):
    small.period("weeks", date(2025, 12, 31), date(2026, 3, 31), year="FY26")
    small.period(
        "foreign", date(2025, 7, 1), date(2026, 6, 30), year="H", schedule="july"
    )
    small.add(
        "fiscal_year",
        fiscal_schedule_id="july",
        fiscal_year_name="H",
        fiscal_year_number=2025,
    )
    small.plan("astray", "foreign", ("6000", 1))
    findings_df = queries.fiscal_calendar_audit(spark, small.write())
    assert collect_sorted(
        findings_df, "conflicting_key", "fiscal_posting_interval_id", "failure_reason"
    ) == [
        ("FY26 / weeks", "m12", planning.PERIODS_OVERLAP),
        ("H", None, planning.FISCAL_YEAR_MISMATCH),
        ("astray", "foreign", planning.SCHEDULE_MISMATCH),
    ]


def test_duplicate_headers_are_not_reported_as_sequence_number_reuse(spark, small):
    for entry_id, sequence_number in zip("aabcde", ["01", "01", "5", "005", "6", "9x"]):
        small.header(
            entry_id, journal_sequence_number=sequence_number, ledger_period_id="p"
        )
    findings_df = queries.sequence_gaps(spark, small.write())
    rows = collect_sorted(
        findings_df, "finding", "first_number", "last_number", "entry_count"
    )
    assert rows == [("gap", 2, 4, 0), ("reused", 5, 5, 2)]


def test_double_booked_entries_match_identical_lines_in_any_order_within_two_weeks(
    spark, small
):
    bill_lines = [("6000", 10), ("2000", -10)]
    for entry_id, day, lines in (
        ("first", "2025-01-01", bill_lines),
        ("again", "2025-01-15", bill_lines[::-1]),
        ("lines doubled", "2025-01-16", bill_lines * 2),
        ("too late", "2025-01-30", bill_lines),
    ):
        small.entry(entry_id, day, *lines, external_reference_id="R")
    findings_df = queries.double_booked_entries(spark, small.write())
    rows = collect_sorted(
        findings_df, "journal_entry_id", "earlier_entry_id", "days_apart"
    )
    assert rows == [("again", "first", 14)]


def test_identical_builds_have_no_differences(spark, messy):
    assert queries.diff_general_ledger(spark, messy, changes={}).count() == 0
