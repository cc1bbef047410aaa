"""Report queries that read the source tables and return results with amounts cast to double.

When a ``target`` is given, the query overwrites its table there and returns the written data. The
stored table keeps exact decimals.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.layout import BUDGET_KEY, ENTRY_KEY, FISCAL_COLUMNS, LINE_KEY
from tallymill.operators.frames import aggregate, cast_decimals_to_double
from tallymill.reports import balances, budget, fiscal, history, ledger, publish, tags
from tallymill.settings import STANDARD_SETTINGS, Settings
from tallymill.sources.books import Books, Source, open_books
from tallymill.sources.stores import Store, Target, as_store, resolve_target_store


def open_budget_books(
    spark: SparkSession, source: Source, by_tag: bool = False
) -> Books:
    """Open the books with business plans and the fiscal calendar enabled.

    If ``by_tag`` is set, the standard budget tag types are used by default.
    """
    defaults = Settings(
        budget_tag_types=STANDARD_SETTINGS.budget_tag_types if by_tag else ()
    )
    return open_books(
        spark, source, defaults, fiscal_calendar=True, business_plans=True
    )


def general_ledger(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return posted journal lines with header, company, ledger, account and signed amounts."""
    books = open_books(spark, source)
    return cast_decimals_to_double(
        publish.general_ledger(books, resolve_target_store(spark, target))
    )


def general_ledger_fiscal(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return the general ledger with each line assigned to its company's fiscal period."""
    return general_ledger(
        spark, open_books(spark, source, fiscal_calendar=True), target
    )


def general_ledger_tagged(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    tag_types: Sequence[str] = STANDARD_SETTINGS.ledger_tag_types,
) -> DataFrame:
    """Return the general ledger with fiscal periods and one column per requested tag type."""
    books = open_books(spark, source, ledger_tag_types=tag_types)
    return general_ledger_fiscal(spark, books, target)


def general_ledger_with_unposted(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    statuses: Sequence[str] = ("POSTED", "UNPOSTED"),
) -> DataFrame:
    """Return a pre-close preview of the ledger, treating all of ``statuses`` as posted."""
    return general_ledger(
        spark, open_books(spark, source, posted_statuses=statuses), target
    )


def ledger_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return every version of each ledger line with its validity interval."""
    history_df = history.build_ledger_history(open_books(spark, source))
    return cast_decimals_to_double(
        resolve_target_store(spark, target).write(publish.HISTORY, history_df)
    )


def ledger_as_of(
    spark: SparkSession, source: Store | str, moment: datetime
) -> DataFrame:
    """Return a point-in-time ledger snapshot, reading only the history table in ``source``."""
    return cast_decimals_to_double(
        history.as_of(as_store(source).read(spark, publish.HISTORY), moment)
    )


def ledger_by_period(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return beginning balance, net change and ending balance per series and calendar month."""
    balances_df = balances.build_balances_from_books(open_books(spark, source))
    return cast_decimals_to_double(
        resolve_target_store(spark, target).write(publish.BALANCES, balances_df)
    )


def placed_budget_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return plan lines with their fiscal period, signed amount and one value per budget tag."""
    return cast_decimals_to_double(
        budget.assign_budget_periods(open_budget_books(spark, source, by_tag=True))
    )


def budget_vs_actuals(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return budget, actuals and variance per company, account, currency and period."""
    books = open_budget_books(spark, source)
    return cast_decimals_to_double(
        publish.budget_vs_actuals(books, resolve_target_store(spark, target))
    )


def budget_vs_actuals_by_tag(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    tag_types: Sequence[str] = STANDARD_SETTINGS.budget_tag_types,
) -> DataFrame:
    """Return the budget report with the given tag types added to its grouping key."""
    return budget_vs_actuals(
        spark, open_books(spark, source, budget_tag_types=tag_types), target
    )


def journal_line_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return journal tag links with their type and value. Useful for tags with no ledger column."""
    books = open_books(spark, source)
    links = books.staged("journal_entry_line_worktag")
    return tags.resolve_tags(links, tags.build_tag_lookup(books)).selectExpr(
        "source_relation",
        "journal_entry_id",
        "journal_entry_line_index",
        "worktag_id",
        "worktag_type",
        "worktag_value",
        "is_custom",
    )


def journal_tag_cells(
    spark: SparkSession,
    source: Source,
    tag_types: Sequence[str] = STANDARD_SETTINGS.ledger_tag_types,
) -> DataFrame:
    """Return one row per tagged journal line with a column per tag type, for line-level joins."""
    books = open_books(spark, source)
    links = books.staged("journal_entry_line_worktag")
    return tags.pivot_tags_multi(
        links, tags.build_tag_lookup(books), LINE_KEY, tag_types
    )


def tagged_plan_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return all plan lines with their signed amount and one value per budget tag.

    Lines that match no fiscal period are included.
    """
    books = open_budget_books(spark, source, by_tag=True)
    return cast_decimals_to_double(
        budget.build_plan_lines(books, books.settings.budget_tag_types).drop(
            "worktag_ids"
        )
    )


def posted_entry_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each posted journal header with its fiscal period."""
    books = open_books(spark, source)
    entries = fiscal.assign_fiscal_period(ledger.get_posted_entries(books), books)
    return entries.selectExpr(
        *ENTRY_KEY, "company_id", "accounting_date", *FISCAL_COLUMNS
    )


def monthly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the net change per series and month, for months that have dated postings."""
    lines = ledger.get_posted_lines(open_books(spark, source), ledger=True)
    return cast_decimals_to_double(
        balances.aggregate_monthly_activity(balances.monthly_activity(lines))
    )


def month_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar months from the ledger's first posting to its last, numbered from 1."""
    lines = ledger.get_posted_lines(open_books(spark, source))
    return balances.build_month_spine(
        lines.selectExpr("accounting_date AS period_first_day")
    )


def budget_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum budget amounts across all plans at the grain of the tagged budget report."""
    books = open_budget_books(spark, source, by_tag=True)
    group_key = [*BUDGET_KEY, *budget.get_budget_tag_columns(books.settings)]
    amounts = budget.get_budget_amounts(books)
    return cast_decimals_to_double(
        aggregate(amounts, group_key, budget_amount="sum(budget_amount)")
    )


def actual_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum posted amounts at the grain of the tagged budget report. Plan tables are not required."""
    books = open_budget_books(spark, source, by_tag=True)
    group_key = [*BUDGET_KEY, *budget.get_budget_tag_columns(books.settings)]
    lines = budget.assign_actual_periods(books)
    return cast_decimals_to_double(
        aggregate(lines, group_key, actual_amount="sum(ledger_net_amount)")
    )
