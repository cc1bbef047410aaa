"""Test audits on small datasets with injected errors, boundary cases and hand-computed results."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from tallymill.audits import queries
from tests.support.checks import collect_sorted
from tests.support.tables import SYNCED_AT


def days_after_sync(days):
    return SYNCED_AT + timedelta(days=days)


def test_duplicate_keys_counts_non_deleted_rows_per_source_relation(spark, small):
    for entry_id in ("twice", "twice", "Twice", "once"):
        small.header(entry_id)
    small.header("once", _deleted=True)
    small.header("once", source_relation="other")
    for _ in range(3):
        small.line("once", "6000", 1, index=None)
    small.plan("p", "m1", ("6000", 1, [("Team", "a")] * 2))
    assert collect_sorted(queries.duplicate_keys(spark, small.write())) == [
        ("business_plan_line_worktag", "main", "p", "0", "0", "Team:a", 2),
        ("journal_entry", "main", "twice", None, None, None, 2),
        ("journal_entry_line", "main", "once", None, None, None, 3),
    ]


def test_null_keys_ignores_empty_strings_and_deleted_rows(spark, small):
    small.line("", "6000", 1, index=None)
    small.line("e", "6000", 1)
    small.line("e", "6000", 1, index=None, _deleted=True)
    null_counts_df = queries.null_keys(spark, small.write())
    assert null_counts_df.count() == 20
    assert collect_sorted(null_counts_df.filter("null_rows > 0")) == [
        ("journal_entry_line", "index", 2, 1)
    ]


def test_control_totals_allow_one_cent_tolerance_and_nulls(spark, small):
    for entry_id, control_total in (
        ("a cent", 10.01),
        ("more", 10.0101),
        ("absent", None),
    ):
        small.entry(
            entry_id, "2025-01-15", ("6000", 10), total_ledger_debits=control_total
        )
    small.header("no lines", journal_entry_status="DRAFT", total_ledger_credits=5)
    result_df = queries.control_total_mismatches(spark, small.write())
    assert collect_sorted(
        result_df, "journal_entry_id", "line_count", "line_debits"
    ) == [
        ("more", 1, 10),
        ("no lines", 0, 0),
    ]


def test_reversal_link_faults_reports_missing_self_referencing_and_one_sided_links(
    spark, small
):
    small.header("original", cancel_reversed_by_journal_entry_id="reversal")
    small.header("reversal", cancel_reverses_journal_entry_id="original")
    small.header("other kind", functional_reverses_journal_entry_id="original")
    small.header("loop", cancel_reverses_journal_entry_id="loop")
    small.header("dangling", cancel_reversed_by_journal_entry_id="withdrawn")
    small.header("withdrawn")
    small.header("withdrawn", _deleted=True, _synced=days_after_sync(1))
    assert collect_sorted(
        queries.reversal_link_faults(spark, small.write()).drop("source_relation")
    ) == [
        ("dangling", "cancel_reversed_by", "withdrawn", "missing"),
        ("loop", "cancel_reverses", "loop", "self"),
        ("other kind", "functional_reverses", "original", "one-sided"),
    ]


def test_diff_ledger_by_period_reports_changed_month_and_later_balances(spark, small):
    small.entry("first", "2025-01-15", ("1000", 10))
    small.entry("pending", "2025-02-15", ("1000", 1), journal_entry_status="UNPOSTED")
    small.entry("last", "2025-03-15", ("6000", 7))
    diff_df = queries.diff_ledger_by_period(spark, small.write())
    assert collect_sorted(
        diff_df, "month(period_first_day)", "period_ending_balance", "source"
    ) == [
        (2, 10, "from prod"),
        (2, 11, "from dev"),
        (3, 10, "from prod"),
        (3, 11, "from dev"),
    ]


def test_ledger_completeness_assigns_first_matching_outcome_to_each_raw_line(
    spark, small
):
    small.line("unknown", "6000", 1, _deleted=True)
    small.line("unknown", "6000", 2)
    small.entry("deleted", "2025-01-15", ("6000", 3), _deleted=True)
    small.entry("misspelt", "2025-01-15", ("6000", 4), journal_entry_status="Posted")
    small.entry("sent twice", "2025-01-15", ("6000", -5))
    small.header("sent twice")
    result_df = queries.ledger_completeness(spark, small.write()).drop(
        "source_relation", "currency_id"
    )
    assert collect_sorted(result_df) == [
        ("header deleted", 1, 3, 0, 0),
        ("in ledger", 1, 0, 5, 2),
        ("line deleted", 1, 1, 0, 0),
        ("no header", 1, 2, 0, 0),
        ("not posted", 1, 4, 0, 0),
    ]


def test_budget_completeness_assigns_first_matching_outcome_to_each_plan_line(
    spark, small
):
    small.add(
        "business_plan_entry_line", business_plan_detail_id="lost", debit_amount=1
    )
    small.plan("lifetime", "m1", (None, 2), year=0)
    small.plan("summary", "m13", (None, 3))
    small.plan("no such period", "m13", ("6000", 4), company_id=None)
    small.plan("nobody's", "m1", ("6000", 5), company_id="")
    small.plan("on two schedules", "m2", ("4000", -6))
    small.period("m2", date(2025, 2, 1), date(2025, 2, 28), schedule="second")
    result_df = queries.budget_completeness(spark, small.write())
    assert collect_sorted(result_df, "amount", "outcome", "reported_amount") == [
        (-6, "placed", -12),
        (1, "no plan", 0),
        (2, "project plan", 0),
        (3, "no account", 0),
        (4, "no period", 0),
        (5, "unassigned", 5),
    ]


def test_orphan_references_counts_nulls_orphan_rows_and_orphan_keys_separately(
    spark, small
):
    small.entry("e", "2025-01-15", ("6000", 1), ("9", 1), ("9", 1), ("", 1), (None, 1))
    small.header("e", company_id="North", journal_entry_status="DRAFT")
    assert collect_sorted(
        queries.orphan_references(spark, small.write()).drop("source_relation")
    ) == [
        ("entry_company", 2, 0, 1, 1),
        ("entry_ledger", 2, 0, 0, 0),
        ("line_account", 5, 1, 3, 2),
        ("line_entry", 5, 0, 0, 0),
    ]


def test_unresolved_account_postings_are_aggregated_by_problem(spark, small):
    small.add("ledger_account", id="6100", account_set_id="second", retired=True)
    small.add("ledger_account", id="7000", retired=True)
    small.add("ledger_account", id="6000", account_set_id="second", _deleted=True)
    small.entry(
        "a", "2025-01-15", ("6000", 1), ("6100", 2), ("7000", 3), ("9", 4), (None, 5)
    )
    small.entry("b", "2025-03-01", ("9", -1))
    result_df = queries.unresolved_account_postings(spark, small.write())
    assert collect_sorted(
        result_df, "problem", "line_count", "net_total", "month(last_date)"
    ) == [
        ("ambiguous", 1, 2, 1),
        ("no code", 1, 5, 1),
        ("retired", 1, 3, 1),
        ("unknown", 2, 3, 3),
    ]


def test_unposted_backlog_excludes_drafts_posted_later(spark, small):
    for entry_id, amount in (("stuck", 5), ("also stuck", 7), ("done", 100)):
        small.header(entry_id, journal_entry_status="DRAFT", total_ledger_debits=amount)
    small.header("done", _synced=days_after_sync(1))
    small.header("blank", journal_entry_status=None)
    result_df = queries.unposted_backlog(spark, small.write())
    assert collect_sorted(
        result_df, "journal_entry_status", "entry_count", "debit_total"
    ) == [
        ("DRAFT", 2, 12),
        (None, 1, 0),
    ]


def test_late_postings_flags_entries_created_six_or_more_days_after_month_end(
    spark, small
):
    creation_times = [(1, 14, 0), (1, 16, 0), (2, 5, 23), (2, 6, 0)]
    for i, (month, day, hour) in enumerate(creation_times):
        small.header(
            f"e{i}", creation_date=datetime(2025, month, day, hour, tzinfo=UTC)
        )
    result_df = queries.late_postings(spark, small.write())
    assert collect_sorted(result_df) == [
        ("main", "north", date(2025, 1, 1), 4, 1, 11, 22)
    ]


def test_changes_after_posting_are_reported_even_if_reverted(spark, small):
    small.header("rebooked", book_code="a", journal_entry_status="DRAFT")
    small.header("rebooked", book_code="b", _synced=days_after_sync(1))
    small.header("rebooked", book_code="c", _synced=days_after_sync(2))
    small.header("restored")
    small.header("restored", "2024-12-31", _synced=days_after_sync(1))
    small.header("restored", _synced=days_after_sync(2))
    small.header("resent")
    small.header("resent", _synced=days_after_sync(1))
    result_df = queries.entries_changed_after_posting(spark, small.write())
    assert collect_sorted(
        result_df,
        "journal_entry_id",
        "day(changed_at)",
        "field",
        "old_value",
        "new_value",
    ) == [
        ("rebooked", 3, "book_code", "b", "c"),
        ("restored", 2, "accounting_date", "2025-01-15", "2024-12-31"),
        ("restored", 3, "accounting_date", "2024-12-31", "2025-01-15"),
    ]


def test_recurring_entry_requires_four_months_covering_over_half_its_date_range(
    spark, small
):
    for amount, months in ((10, (1, 2, 4, 5)), (20, (1, 2, 4)), (30, (1, 2, 3, 8))):
        for month in months:
            small.entry(f"{amount}-{month}", f"2025-0{month}-10", ("6000", amount))
    result_df = queries.missing_recurring_entries(spark, small.write())
    assert collect_sorted(
        result_df, "first_entry_id", "month(missing_month)", "months_booked"
    ) == [("10-1", 3, 4)]


def test_benford_first_digit_ignores_sign_scale_and_zero_amounts(spark, small):
    small.entry(
        "e", "2025-01-15", *(("6000", amount) for amount in (0.042, 1000, -19, 1.5, 0))
    )
    result_df = queries.first_digit_test(spark, small.write())
    shares = dict.fromkeys(range(1, 10), 0) | {1: 0.75, 4: 0.25}
    deviation = (
        sum(abs(share - math.log10(1 + 1 / digit)) for digit, share in shares.items())
        / 9
    )
    assert collect_sorted(result_df, "digit", "observed_share", "mean_deviation") == [
        (digit, share, pytest.approx(deviation)) for digit, share in shares.items()
    ]


def test_amount_outliers_require_twenty_lines_and_mad_score_above_twenty(spark, small):
    baseline_amounts = [99] * 6 + [100] * 6 + [101] * 6
    small.entry(
        "enough",
        "2025-01-15",
        *(("6000", amount) for amount in [*baseline_amounts, 120, -121]),
    )
    small.entry(
        "too few",
        "2025-01-15",
        *(("6100", amount) for amount in [*baseline_amounts, 9000]),
    )
    result_df = queries.amount_outliers(spark, small.write())
    assert collect_sorted(
        result_df, "ledger_net_amount", "median_size", "median_deviation", "score"
    ) == [(-121, 100, 1, 21)]


def test_monetary_unit_sample_line_upper_bound_is_inclusive(spark, small):
    small.entry(
        "e", "2025-01-15", *(("6000", amount) for amount in (5, 9.99, -50, 985.01))
    )
    result_df = queries.monetary_unit_sample(spark, small.write())
    assert collect_sorted(
        result_df, "cumulative_amount", "population_total", "hits"
    ) == [
        (5, 1000, 1),
        (1000, 1000, 99),
    ]
