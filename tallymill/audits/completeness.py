"""Completeness audits: which rows reach the reports, have unresolved references or are excluded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.functions.amounts import sum_or_zero
from tallymill.functions.dates import ACCOUNTING_MONTH
from tallymill.layout import ENTRY_KEY, PLAN_KEY
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import join_aggregated, join_lookup
from tallymill.reports import budget, dimensions, fiscal
from tallymill.reports.ledger import is_posted
from tallymill.sources.books import Books


@dataclass(frozen=True)
class ForeignKey:
    """Columns of a staged table that should match a row in one of its parent tables.

    A key is a string id, optionally followed by a numeric index.
    """

    table: str
    columns: tuple[str, ...]
    parents: dict[str, tuple[str, ...]]


def _same_name_foreign_key(table: str, parent: str, *columns: str) -> ForeignKey:
    return ForeignKey(table, columns, {parent: columns})


FOREIGN_KEYS = {
    "entry_company": _same_name_foreign_key("journal_entry", "company", "company_id"),
    "entry_ledger": _same_name_foreign_key("journal_entry", "ledger", "ledger_id"),
    "line_entry": _same_name_foreign_key(
        "journal_entry_line", "journal_entry", "journal_entry_id"
    ),
    "line_account": ForeignKey(
        "journal_entry_line",
        ("ledger_account_code",),
        {"ledger_account": ("ledger_account_id",)},
    ),
    "link_line": _same_name_foreign_key(
        "journal_entry_line_worktag",
        "journal_entry_line",
        "journal_entry_id",
        "journal_entry_line_index",
    ),
    "link_tag": ForeignKey(
        "journal_entry_line_worktag",
        ("worktag_id",),
        {"worktag": ("worktag_id",), "custom_worktag": ("custom_worktag_id",)},
    ),
    "plan_line_plan": _same_name_foreign_key(
        "business_plan_entry_line",
        "business_plan_detail",
        "business_plan_detail_id",
        "business_plan_detail_index",
    ),
    "plan_line_account": _same_name_foreign_key(
        "business_plan_entry_line", "ledger_account", "ledger_account_id"
    ),
}


def orphan_references(books: Books) -> DataFrame:
    """Count null and orphaned references for each foreign key.

    Child and parent rows are unioned and counted per key instead of joined, which avoids skew
    from hot keys and fan-out from duplicate parents.
    """
    enabled_tables = {table.name for table in books.tables}
    key_dfs = []
    for name, key in FOREIGN_KEYS.items():
        if key.table in enabled_tables:
            key_dfs.append(
                _select_key_values(
                    name, books.staged(key.table), key.columns, is_parent=False
                )
            )
            for parent, columns in key.parents.items():
                key_dfs.append(
                    _select_key_values(
                        name, books.staged(parent), columns, is_parent=True
                    )
                )
    key_counts = aggregate(
        union_by_name(key_dfs),
        ["id", "position", "source_relation", "reference"],
        uses="count_if(NOT is_parent)",
        has_parent="bool_or(is_parent)",
    )
    is_null = "(id IS NULL OR position IS NULL)"
    is_orphan = f"NOT {is_null} AND NOT has_parent"
    return aggregate(
        key_counts.filter("uses > 0"),
        ["source_relation", "reference"],
        checked_rows="sum(uses)",
        null_rows=sum_or_zero("uses", is_null),
        orphan_rows=sum_or_zero("uses", is_orphan),
        missing_keys=f"count_if({is_orphan})",
    )


def _select_key_values(
    name: str, df: DataFrame, columns: tuple[str, ...], is_parent: bool
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS reference",
        "source_relation",
        f"{columns[0]} AS id",
        f"{columns[1] if len(columns) > 1 else '0L'} AS position",
        f"{is_parent} AS is_parent",
    )


def ledger_completeness(books: Books) -> DataFrame:
    """Summarize landed journal lines by outcome: in the ledger, or the first exclusion reason."""
    header_counts = aggregate(
        books.landed("journal_entry").withColumn(
            "is_posted", is_posted(books.settings)
        ),
        ENTRY_KEY,
        live_headers="count_if(NOT is_deleted)",
        posted_headers="count_if(NOT is_deleted AND is_posted)",
    )
    outcome_expr = """CASE
        WHEN is_deleted THEN 'line deleted'
        WHEN live_headers IS NULL THEN 'no header'
        WHEN live_headers = 0 THEN 'header deleted'
        WHEN posted_headers = 0 THEN 'not posted'
        ELSE 'in ledger'
    END AS outcome"""
    return aggregate(
        join_aggregated(books.landed("journal_entry_line"), header_counts, ENTRY_KEY),
        ["source_relation", "currency_id", outcome_expr],
        line_count="count(*)",
        debit_total=sum_or_zero("debit_amount"),
        credit_total=sum_or_zero("credit_amount"),
        ledger_rows=sum_or_zero("posted_headers", "NOT is_deleted"),
    )


def budget_completeness(books: Books) -> DataFrame:
    """Summarize plan lines by outcome: in the budget report, or the first exclusion reason."""
    period_counts = aggregate(
        fiscal.get_plan_periods(books),
        ["source_relation", *budget.PLAN_PERIOD_KEY],
        periods="count(*)",
    )
    plans = budget.plans(books).withColumn("has_plan", lit(True))
    lines = budget.build_plan_lines(books).join(plans, PLAN_KEY, "left")
    outcome_expr = """CASE
        WHEN has_plan IS NULL THEN 'no plan'
        WHEN plan_year = 0 THEN 'project plan'
        WHEN ledger_account_id IS NULL THEN 'no account'
        WHEN periods IS NULL THEN 'no period'
        WHEN nullif(company_id, '') IS NULL THEN 'unassigned'
        ELSE 'placed'
    END AS outcome"""
    return aggregate(
        join_lookup(lines, period_counts, *budget.PLAN_PERIOD_KEY),
        ["source_relation", "currency_id", outcome_expr],
        line_count="count(*)",
        amount=sum_or_zero("budget_amount"),
        reported_amount=sum_or_zero(
            "budget_amount * int(periods)", "ledger_account_id IS NOT NULL"
        ),
    )


def unresolved_account_postings(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize postings to account codes that are null, unknown, ambiguous or retired."""
    postings = aggregate(
        ledger,
        ["source_relation", "ledger_account_code", "ledger_currency_id"],
        line_count="count(*)",
        net_total="sum(ledger_net_amount)",
        first_date="min(accounting_date)",
        last_date="max(accounting_date)",
    )
    problem_expr = """CASE
        WHEN ledger_account_code IS NULL THEN 'no code'
        WHEN definitions IS NULL THEN 'unknown'
        WHEN definitions > 1 THEN 'ambiguous'
        WHEN is_retired THEN 'retired'
    END AS problem"""
    group_key = postings.columns[:3]
    measures = postings.columns[3:]
    return (
        join_lookup(
            postings,
            dimensions.summarize_account_codes(accounts),
            "ledger_account_code",
        )
        .selectExpr(*group_key, problem_expr, *measures)
        .filter("problem IS NOT NULL")
    )


def unposted_backlog(books: Books) -> DataFrame:
    """Summarize entries whose current version is unposted, by company, ledger, status and month."""
    headers = books.with_settings(current_versions=True).staged("journal_entry")
    return aggregate(
        headers.filter(~is_posted(books.settings).eqNullSafe(True)),
        [
            "source_relation",
            "company_id",
            "ledger_id",
            "journal_entry_status",
            f"{ACCOUNTING_MONTH} AS month",
        ],
        entry_count="count(*)",
        debit_total=sum_or_zero("total_ledger_debits"),
        oldest_created_at="min(created_at)",
    )
