from datetime import date

import pytest

from tallymill import Books, Settings
from tallymill.analyses.queries import budget_status
from tallymill.reports import budget
from tallymill.reports.queries import budget_vs_actuals, budget_vs_actuals_by_tag
from tests.support.checks import collect_sorted

PRESENCE_COLUMNS = ["has_budget", "has_actuals"]


def test_joins_budget_to_actuals_by_period_with_year_to_date_variance(spark, small):
    small.plan("p1", "m1", ("6000", 100))
    small.plan("p2", "m2", ("6000", 100))
    small.entry("january", "2025-01-15", ("6000", 120))
    small.entry("october", "2025-10-15", ("6000", 50))
    report_df = budget_vs_actuals(spark, small.write())
    variance_columns = [
        "variance_amount",
        "variance_percent",
        "variance_amount_year_to_date",
    ]
    assert collect_sorted(
        report_df,
        "month(fiscal_month_start_date)",
        *PRESENCE_COLUMNS,
        *variance_columns
    ) == [
        (1, True, True, 20, 0.2, 20),
        (2, True, False, -100, -1, -80),
        (10, False, True, 50, None, -30),
    ]


def test_has_budget_is_true_when_budget_sums_to_zero(spark, small):
    small.plan("p", "m1", ("6000", 0.1), ("6000", 0.2), ("6000", -0.3))
    report_df = budget_vs_actuals(spark, small.write())
    assert collect_sorted(
        report_df, "has_budget", "budget_amount", "variance_percent"
    ) == [(True, 0, None)]


def test_income_above_plan_has_under_budget_status(spark, small):
    small.plan("p", "m6", ("4000", -100))
    small.entry("e", "2025-06-01", ("4000", -120))
    status_df = budget_status(spark, small.write(), date(2025, 6, 30))
    assert collect_sorted(status_df, "variance_amount", "period_status") == [
        (-20, "under")
    ]


def test_budget_without_company_is_retained_and_logs_warning(spark, small, caplog):
    small.plan("none", "m1", ("6000", 1), company_id=None)
    small.plan("blank", "m1", ("6000", 2), company_id="")
    small.plan("unknown", "m1", ("6000", 4), company_id="unknown")
    report_df = budget_vs_actuals(spark, small.write())
    rows = collect_sorted(report_df, "company_name", "has_company", "budget_amount")
    assert rows == [("Unassigned", False, 3), (None, True, 4)]
    assert "1 rows have no company" in caplog.text


def test_excludes_project_plans_and_summary_lines(spark, small):
    small.plan("project", "m1", ("6000", 1), year=0)
    small.plan("summary", "m1", (None, 2))
    assert budget_vs_actuals(spark, small.write()).count() == 0


def test_year_missing_from_fiscal_year_table_has_budget_but_no_actuals(spark, small):
    small.period("first", date(2026, 5, 1), date(2026, 10, 31), year="26/27")
    small.period("second", date(2026, 11, 1), date(2027, 4, 30), year="26/27")
    small.plan("p", "first", ("6000", 10), year=2027)
    small.entry("e", "2026-06-01", ("6000", 7))
    report_df = budget_vs_actuals(spark, small.write())
    assert collect_sorted(
        report_df, *PRESENCE_COLUMNS, "fiscal_schedule_code", "fiscal_year_end_date"
    ) == [(True, False, None, date(2027, 4, 30))]


def test_plan_uses_max_tag_value_and_multi_valued_actuals_are_unmatched(spark, small):
    team_tags = [("Team", "a"), ("Team", "b")]
    small.plan("p", "m1", ("6000", 10, team_tags))
    small.entry("e", "2025-01-15", ("6000", 1, team_tags), ("6000", 2, team_tags[1:]))
    report_df = budget_vs_actuals_by_tag(spark, small.write(), tag_types=["Team"])
    assert collect_sorted(report_df, "team", "budget_amount", "actual_amount") == [
        ("a | b", 0, 1),
        ("b", 10, 2),
    ]


def test_plan_tags_can_come_from_a_link_table(spark, small):
    small.plan("p", "m1", ("6000", 10), ("6000", 5))
    small.add("currency", id="USD", currency_code="dollar")
    small.add(
        "business_plan_line_worktag",
        business_plan_detail_id="p",
        business_plan_detail_index=0,
        business_plan_entry_line_index=1,
        worktag_id=small.tag("Group", "g"),
    )
    books = Books(
        spark, small.write(), Settings(plan_tag_table=True, currency_table=True)
    )
    report_df = budget_vs_actuals_by_tag(spark, books, tag_types=["Group"])
    assert len(report_df.columns) == 30
    rows = collect_sorted(report_df, "`group`", "budget_amount", "currency_code")
    assert rows == [("g", 5, "dollar"), (None, 10, "dollar")]


def test_report_requires_fiscal_calendar_and_business_plans(spark, small):
    with pytest.raises(ValueError, match="needs both"):
        budget.budget_vs_actuals(
            Books(spark, small.write(), Settings(business_plans=True))
        )
