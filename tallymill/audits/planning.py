"""Audits of the budget report's assumptions: a consistent fiscal calendar and single-valued tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.functions.dates import months_spanning
from tallymill.layout import FISCAL_PERIOD, FISCAL_YEAR
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import join_lookup
from tallymill.reports import budget, fiscal, tags
from tallymill.settings import tag_columns
from tallymill.sources.books import Books

# Failure reasons. Alerting rules match on these strings.
PERIODS_OVERLAP = "two fiscal periods of the same schedule overlap"
SCHEDULE_MISMATCH = (
    "a business plan dates against a schedule its company does not report on"
)
FISCAL_YEAR_MISMATCH = (
    "the declared fiscal year number disagrees with the year its periods end in"
)


def multi_valued_budget_tags(books: Books) -> DataFrame:
    """Return plan lines with multiple values for a budget tag. The report keeps only one value."""
    tag_types = list(tag_columns(books.settings.budget_tag_types).values())
    tag_values = tags.resolve_tags(
        books.staged("business_plan_line_worktag"),
        tags.filter_tags_by_type(tags.build_tag_lookup(books), tag_types),
    )
    group_by = [
        "source_relation",
        "business_plan_detail_id",
        "business_plan_detail_index",
        "business_plan_entry_line_index",
        "worktag_type",
    ]
    value_counts = aggregate(
        tag_values, group_by, distinct_worktag_values="count(DISTINCT worktag_value)"
    )
    return value_counts.filter("distinct_worktag_values > 1")


def fiscal_calendar_audit(books: Books) -> DataFrame:
    """Return fiscal calendar errors that would duplicate or misallocate amounts in the reports."""
    periods = books.staged("fiscal_period")
    return union_by_name(
        [
            overlapping_periods(periods),
            plan_schedule_conflicts(books),
            fiscal_year_conflicts(books.staged("fiscal_year"), periods),
        ]
    )


def overlapping_periods(periods: DataFrame) -> DataFrame:
    """Return one row per pair of overlapping periods within a fiscal schedule.

    The self-join is binned by calendar month, so only periods that share a month are compared.
    """
    start = "fiscal_month_start_date"
    end = "fiscal_month_end_date"
    months_expr = months_spanning(f"least({start}, {end})", f"greatest({start}, {end})")
    periods_by_month = periods.selectExpr(
        "source_relation",
        *FISCAL_PERIOD,
        start,
        end,
        f"explode({months_expr}) AS month",
    )
    join_keys = ["source_relation", "fiscal_schedule_id", "month"]
    other_periods = periods_by_month.selectExpr(
        *join_keys,
        "fiscal_year_name AS other_year",
        "fiscal_posting_interval_id AS other_interval",
        f"{start} AS other_start",
        f"{end} AS other_end",
    )
    overlaps = (
        periods_by_month.join(other_periods, join_keys)
        .filter(f"{start} <= other_end AND other_start <= {end}")
        .filter(
            "(fiscal_year_name, fiscal_posting_interval_id) < (other_year, other_interval)"
        )
        .drop("month")
        .distinct()
    )
    return _format_failures(
        overlaps, PERIODS_OVERLAP, "concat(other_year, ' / ', other_interval)"
    )


def plan_schedule_conflicts(books: Books) -> DataFrame:
    """Return plans whose fiscal schedule differs from their company's, so no posting can match."""
    schedules = books.staged("fiscal_year").selectExpr(
        "source_relation",
        "fiscal_schedule_code",
        "fiscal_schedule_id AS company_schedule_id",
    )
    plans = budget.plans(books)
    plans = join_lookup(
        plans, fiscal.get_plan_periods(books), *budget.PLAN_PERIOD_KEY, how="inner"
    )
    plans = join_lookup(
        plans, fiscal.get_company_schedules(books), "company_id", how="inner"
    )
    plans = join_lookup(
        plans, schedules.distinct(), "fiscal_schedule_code", how="inner"
    )
    conflicts = plans.filter("company_schedule_id <> fiscal_schedule_id")
    return _format_failures(conflicts, SCHEDULE_MISMATCH, "business_plan_detail_id")


def fiscal_year_conflicts(years: DataFrame, periods: DataFrame) -> DataFrame:
    """Return fiscal years whose declared number differs from the year their last period ends in."""
    conflicts = (
        join_lookup(years, fiscal.get_fiscal_year_bounds(periods), *FISCAL_YEAR)
        .filter("fiscal_year_number <> year(last_day)")
        .withColumn("fiscal_posting_interval_id", lit(None).cast("string"))
    )
    return _format_failures(conflicts, FISCAL_YEAR_MISMATCH, "fiscal_year_name")


def _format_failures(df: DataFrame, reason: str, conflicting_key: str) -> DataFrame:
    return df.selectExpr(
        f"'{reason}' AS failure_reason",
        "source_relation",
        *FISCAL_PERIOD,
        f"{conflicting_key} AS conflicting_key",
    )
