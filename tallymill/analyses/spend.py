"""Spend analyses. Multi-valued tag cells are not split, so each line is counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.accounts import IS_SPEND
from tallymill.functions.amounts import ratio
from tallymill.functions.dates import ACCOUNTING_MONTH
from tallymill.functions.keys import listed, quoted
from tallymill.layout import ACCOUNT_KEY, LINE_KEY
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_null_safe, join_aggregated
from tallymill.reports import tags
from tallymill.session import materialize
from tallymill.settings import (
    COST_CENTER,
    SPEND_CATEGORY,
    SUPPLIER,
    tag_column,
    tag_columns,
)
from tallymill.sources.books import Books


def spend_lines(ledger: DataFrame) -> DataFrame:
    """Return expense account lines that are not marked as excluded from spend."""
    return ledger.filter(IS_SPEND)


def spend_by_tag(ledger: DataFrame, tag_types: Sequence[str]) -> DataFrame:
    """Aggregate spend by tag type and cell value, with its share of the currency's total spend."""
    map_entries = ", ".join(
        f"'{column}', {quoted(column)}" for column in tag_columns(tag_types)
    )
    tag_type_key = ["source_relation", "ledger_currency_id", "tag_type"]
    spend = aggregate(
        spend_lines(ledger).selectExpr(
            "*", f"explode(map({map_entries})) AS (tag_type, tag_cell)"
        ),
        [*tag_type_key, "tag_cell"],
        line_count="count(*)",
        spend="sum(ledger_net_amount)",
    )
    spend = materialize(spend, "spend-by-tag")
    totals = aggregate(spend, tag_type_key, all_spend="sum(spend)")
    return join_null_safe(spend, totals, tag_type_key).selectExpr(
        *spend.columns, f"{ratio('spend', 'all_spend')} AS share"
    )


def filter_lines_by_tag(
    ledger: DataFrame, books: Books, tag_type: str, value: str
) -> DataFrame:
    """Return lines tagged with this exact value, including lines that also have other values.

    Matches on tag links rather than cells because a value may contain the cell separator.
    """
    tags_of_type = tags.filter_tags_by_type(tags.build_tag_lookup(books), [tag_type])
    links = tags.resolve_tags(
        books.staged("journal_entry_line_worktag"),
        tags_of_type.filter(col("worktag_value") == value),
    )
    return join_aggregated(
        ledger, links.selectExpr(*LINE_KEY).distinct(), LINE_KEY, "left_semi"
    )


def monthly_spend(ledger: DataFrame) -> DataFrame:
    """Aggregate spend by account and month."""
    return aggregate(
        spend_lines(ledger),
        [*ACCOUNT_KEY, f"{ACCOUNTING_MONTH} AS month"],
        line_count="count(*)",
        spend="sum(ledger_net_amount)",
    )


def spend_subtotals(ledger: DataFrame) -> DataFrame:
    """Aggregate yearly spend for every combination of company, cost center and spend category.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for company, 2 for cost center and 1 for
    spend category. It distinguishes a subtotal from a group whose value is null.
    """
    base_key = ["source_relation", "ledger_currency_id", "year"]
    dimensions = {
        "company_id": (4, "company_id"),
        "cost_center": (2, tag_column(COST_CENTER)),
        "spend_category": (1, tag_column(SPEND_CATEGORY)),
    }
    # Unlike cube, explode preserves the partitioning by entry from the header join.
    # Entries are then deduplicated within partitions, without shuffling eight copies of each line.
    exploded_lines = (
        spend_lines(ledger)
        .filter("accounting_date IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, 7)) AS _level")
        .selectExpr(
            "source_relation",
            "ledger_currency_id",
            "year(accounting_date) AS year",
            "_level AS level",
            *(
                f"if(_level & {bit} = 0, {column}, NULL) AS {name}"
                for name, (bit, column) in dimensions.items()
            ),
            "journal_entry_id",
            "ledger_net_amount",
        )
    )
    return aggregate(
        exploded_lines,
        [*base_key, "level", *dimensions],
        line_count="count(*)",
        entry_count="count(DISTINCT journal_entry_id)",
        spend="sum(ledger_net_amount)",
    )


def top_suppliers(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top suppliers per company and year, with their shares of total supplier spend."""
    company_key = ["source_relation", "company_id", "ledger_currency_id"]
    group_key = [*company_key, "year"]
    supplier_column = tag_column(SUPPLIER)
    supplier_spend = aggregate(
        spend_lines(ledger).filter(
            f"accounting_date IS NOT NULL AND {supplier_column} IS NOT NULL"
        ),
        [
            *company_key,
            "year(accounting_date) AS year",
            f"{supplier_column} AS supplier",
        ],
        spend="sum(ledger_net_amount)",
    )
    supplier_spend = materialize(supplier_spend.filter("spend > 0"), "supplier-spend")
    # Rank separately from the totals so that each task only shuffles its local top N rows.
    rank_window = (
        f"OVER (PARTITION BY {listed(group_key)} ORDER BY spend DESC, supplier)"
    )
    ranked = supplier_spend.selectExpr("*", f"row_number() {rank_window} AS position")
    totals = aggregate(supplier_spend, group_key, all_spend="sum(spend)")
    return join_null_safe(
        ranked.filter(f"position <= {top_n}"), totals, group_key
    ).selectExpr(
        *group_key,
        "position",
        "supplier",
        "spend",
        f"{ratio('spend', 'all_spend')} AS share",
        f"{ratio(f'sum(spend) {rank_window}', 'all_spend')} AS cumulative_share",
    )
