"""Independent recomputation of the budget report's amounts from the staged tables.

An audit that reused the report's code would reproduce its bugs. This module therefore implements
its own tag resolution, period lookup and aggregation, and imports nothing from ``reports``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lower, sequence, when, year

from tallymill.functions.amounts import sum_or_zero
from tallymill.functions.keys import quoted
from tallymill.layout import (
    FISCAL_PERIOD,
    FISCAL_YEAR,
    LINE_KEY,
    PLAN_KEY,
    PLAN_LINE_KEY,
)
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import join_aggregated, join_lookup
from tallymill.settings import tag_columns
from tallymill.sources.books import Books


def recompute_budget(books: Books) -> DataFrame:
    """Return ``source_budget_amount`` subtotals for the caller to sum by budget key."""
    if books.settings.plan_tag_table:
        join_keys = PLAN_LINE_KEY
        links = books.staged("business_plan_line_worktag")
    else:
        join_keys = ["worktag_ids", "source_relation"]
        links = books.staged("business_plan_entry_line").withColumn(
            "worktag_id", explode(join_keys[0])
        )
    lines = books.staged("business_plan_entry_line").filter(
        "ledger_account_id IS NOT NULL"
    )
    lines = _with_tags(lines, links, join_keys, books, "max({value})")
    amounts = aggregate(
        lines.join(books.staged("business_plan_detail"), PLAN_KEY),
        [
            *_account_and_tag_exprs(books, "ledger_account_id", "currency_id"),
            "fiscal_time_interval_id AS fiscal_posting_interval_id",
            "nullif(plan_year, 0) AS year_number",
        ],
        source_budget_amount=f"{sum_or_zero('debit_amount')} - {sum_or_zero('credit_amount')}",
    )

    periods = books.staged("fiscal_period")
    years = aggregate(
        periods,
        ["source_relation", *FISCAL_YEAR],
        ends_in="year(max(fiscal_month_end_date))",
        intervals="collect_list(fiscal_posting_interval_id)",
    )
    calendar = join_lookup(years, books.staged("fiscal_year"), *FISCAL_YEAR).selectExpr(
        "source_relation",
        *FISCAL_YEAR,
        "coalesce(fiscal_year_number, ends_in) AS year_number",
        "explode(intervals) AS fiscal_posting_interval_id",
    )
    with_periods = join_lookup(
        amounts, calendar, "fiscal_posting_interval_id", "year_number", how="inner"
    )
    return with_periods.drop("year_number")


def recompute_actuals(books: Books, ledger: DataFrame) -> DataFrame:
    """Return line-level ``source_actual_amount`` values for the caller to sum by budget key.

    Any period and tag columns already in ``ledger`` are ignored.
    """
    lines = ledger.filter("ledger_account_code IS NOT NULL").select(
        *LINE_KEY,
        "company_id",
        "ledger_account_code",
        "ledger_currency_id",
        "accounting_date",
        "ledger_net_amount",
    )
    agg_template = "listagg({value}, ' | ') WITHIN GROUP (ORDER BY {value})"
    lines = _with_tags(
        lines, books.staged("journal_entry_line_worktag"), LINE_KEY, books, agg_template
    )
    companies = books.staged("company").select(
        "source_relation", "company_id", "fiscal_schedule_code"
    )
    lines = join_lookup(lines, companies, "company_id", how="inner")
    lines = lines.withColumn("calendar_year", year("accounting_date"))
    with_periods = join_lookup(
        lines,
        _build_period_lookup(books),
        "fiscal_schedule_code",
        "calendar_year",
        how="inner",
    )
    is_in_period = (
        "accounting_date BETWEEN fiscal_month_start_date AND fiscal_month_end_date"
    )
    return with_periods.filter(is_in_period).selectExpr(
        *_account_and_tag_exprs(books, "ledger_account_code", "ledger_currency_id"),
        *FISCAL_PERIOD,
        "ledger_net_amount AS source_actual_amount",
    )


def _build_period_lookup(books: Books) -> DataFrame:
    """Return periods that have a ``fiscal_year`` row, expanded by schedule code and calendar year."""
    years = books.staged("fiscal_year")
    schedule_codes = years.select(
        "source_relation", "fiscal_schedule_id", "fiscal_schedule_code"
    ).distinct()
    declared_years = years.select("source_relation", *FISCAL_YEAR)
    periods = join_lookup(
        books.staged("fiscal_period"), declared_years, *FISCAL_YEAR, how="inner"
    )
    calendar_years = sequence(
        year("fiscal_month_start_date"), year("fiscal_month_end_date")
    )
    periods_with_codes = join_lookup(
        periods, schedule_codes, "fiscal_schedule_id", how="inner"
    )
    return periods_with_codes.withColumn("calendar_year", explode(calendar_years))


def _account_and_tag_exprs(
    books: Books, account_column: str, currency_column: str
) -> list[str]:
    quoted_tags = map(quoted, tag_columns(books.settings.budget_tag_types))
    return [
        "source_relation",
        "nullif(company_id, '') AS company_id",
        f"{account_column} AS ledger_account_id",
        f"nullif({currency_column}, '') AS currency_id",
        *(f"nullif({name}, '') AS {name}" for name in quoted_tags),
    ]


def _with_tags(
    lines: DataFrame,
    links: DataFrame,
    join_keys: list[str],
    books: Books,
    agg_template: str,
) -> DataFrame:
    """Add one column per budget tag type. Tags are pivoted before being joined to the links."""
    tag_types_by_column = tag_columns(books.settings.budget_tag_types)
    if not tag_types_by_column:
        return lines
    tags = union_by_name(
        books.staged(table).select(
            "source_relation",
            col(f"{table}_id").alias("worktag_id"),
            *(
                when(
                    lower(type_column) == tag_type.lower(), col(f"{table}_value")
                ).alias(name)
                for name, tag_type in tag_types_by_column.items()
            ),
        )
        for table, type_column in (
            ("worktag", "worktag_type"),
            ("custom_worktag", "configuration_code"),
        )
    ).dropna("all", subset=list(tag_types_by_column))
    tag_values = join_lookup(
        links.select(*join_keys, "worktag_id").dropna(), tags, "worktag_id", how="inner"
    )
    agg_exprs = {
        name: agg_template.format(value=quoted(name)) for name in tag_types_by_column
    }
    return join_aggregated(
        lines, aggregate(tag_values, join_keys, **agg_exprs), join_keys
    )
