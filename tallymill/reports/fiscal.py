"""Fiscal calendar lookups.

Postings and plans join to fiscal periods on different keys. Postings use their accounting date and
their company's schedule. Plans have no schedule and use a year number and a posting interval.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.functions.dates import ACCOUNTING_MONTH, months_spanning
from tallymill.functions.keys import listed
from tallymill.layout import FISCAL_PERIOD, FISCAL_YEAR
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import broadcast_if_small, join_lookup
from tallymill.sources.books import Books

_PERIOD_COLUMNS = [
    "source_relation",
    *FISCAL_PERIOD,
    "fiscal_posting_interval_code AS fiscal_month_name",
    "fiscal_month_start_date",
    "fiscal_month_end_date",
]


def get_company_schedules(books: Books) -> DataFrame:
    """Return each company's fiscal schedule code."""
    return books.staged("company").selectExpr(
        "source_relation", "company_id", "fiscal_schedule_code"
    )


def posting_periods(books: Books) -> DataFrame:
    """Return the periods that postings can be assigned to, one row per period and schedule code.

    Only the fiscal year table maps codes to schedules, so periods without a fiscal year row are
    excluded.
    """
    schedule_window = "PARTITION BY source_relation, fiscal_schedule_id"
    years = (
        books.staged("fiscal_year")
        .selectExpr(
            "*", f"collect_set(fiscal_schedule_code) OVER ({schedule_window}) AS codes"
        )
        .selectExpr(
            "source_relation",
            *FISCAL_YEAR,
            "explode(codes) AS fiscal_schedule_code",
            "fiscal_year_start_date",
            "fiscal_year_end_date",
        )
    )
    periods = books.staged("fiscal_period").selectExpr(*_PERIOD_COLUMNS)
    return join_lookup(years, periods, *FISCAL_YEAR, how="inner")


def assign_fiscal_period(postings: DataFrame, books: Books) -> DataFrame:
    """Add the nine fiscal columns by ``company_id`` and ``accounting_date``.

    Postings outside the calendar get nulls. A posting in overlapping periods is deliberately
    duplicated, once per period, so that the calendar audit and the key tests detect the overlap.

    Periods are exploded by the calendar months they overlap. This turns the range join into a hash
    lookup of one or two candidates, regardless of how many years the calendar covers.
    """
    months_expr = months_spanning("fiscal_month_start_date", "fiscal_month_end_date")
    periods = (
        posting_periods(books)
        .filter("fiscal_month_start_date <= fiscal_month_end_date")
        .selectExpr("*", f"explode({months_expr}) AS _month")
        .withColumnRenamed("source_relation", "_connection")
    )
    schedules = get_company_schedules(books).withColumnRenamed(
        "fiscal_schedule_code", "_schedule"
    )
    join_condition = expr(
        f"""_schedule = fiscal_schedule_code AND source_relation = _connection
        AND {ACCOUNTING_MONTH} = _month
        AND accounting_date BETWEEN fiscal_month_start_date AND fiscal_month_end_date"""
    )
    return (
        join_lookup(postings, schedules, "company_id")
        .join(broadcast_if_small(periods), join_condition, "left")
        .drop("_schedule", "_connection", "_month")
    )


def assign_fiscal_year(postings: DataFrame, books: Books) -> DataFrame:
    """Add ``fiscal_year_name`` by the year's own date range, using the minimum name on overlaps."""
    year_struct = (
        "struct(fiscal_year_name, fiscal_year_start_date, fiscal_year_end_date)"
    )
    calendars = aggregate(
        books.staged("fiscal_year"),
        ["fiscal_schedule_code", "source_relation"],
        _years=f"collect_list({year_struct})",
    )
    calendars = join_lookup(
        get_company_schedules(books), calendars, "fiscal_schedule_code"
    )
    contains_date = "y -> accounting_date BETWEEN y.fiscal_year_start_date AND y.fiscal_year_end_date"
    return (
        join_lookup(postings, calendars.drop("fiscal_schedule_code"), "company_id")
        .withColumn(
            "fiscal_year_name",
            expr(f"array_min(filter(_years, {contains_date}).fiscal_year_name)"),
        )
        .drop("_years")
    )


def get_fiscal_year_bounds(periods: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` covered by each fiscal year's periods."""
    return aggregate(
        periods,
        ["source_relation", *FISCAL_YEAR],
        first_day="min(fiscal_month_start_date)",
        last_day="max(fiscal_month_end_date)",
    )


def build_fiscal_period_detail(books: Books) -> DataFrame:
    """Return every period with the nine fiscal columns and its ``fiscal_year_number``.

    Values from the fiscal year row take precedence. Missing dates are derived from the year's
    periods, and a missing year number defaults to the calendar year in which the last period ends.
    """
    year_window = f"OVER (PARTITION BY source_relation, {listed(FISCAL_YEAR)})"
    first_day = f"min(fiscal_month_start_date) {year_window}"
    last_day = f"max(fiscal_month_end_date) {year_window}"
    periods = books.staged("fiscal_period")
    return join_lookup(periods, books.staged("fiscal_year"), *FISCAL_YEAR).selectExpr(
        *_PERIOD_COLUMNS,
        "fiscal_schedule_code",
        f"coalesce(fiscal_year_start_date, {first_day}) AS fiscal_year_start_date",
        f"coalesce(fiscal_year_end_date, {last_day}) AS fiscal_year_end_date",
        f"coalesce(fiscal_year_number, year({last_day})) AS fiscal_year_number",
    )


def get_plan_periods(books: Books) -> DataFrame:
    """Return the periods that plans can join to by ``plan_year`` and posting interval.

    Year 0 marks a project's lifetime budget, which has no fiscal period.
    """
    return (
        build_fiscal_period_detail(books)
        .selectExpr(
            "source_relation", *FISCAL_PERIOD, "fiscal_year_number AS plan_year"
        )
        .filter("plan_year <> 0")
    )
