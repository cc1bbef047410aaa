"""The general ledger: every posted journal line with its header, labels and signed amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallymill.functions.amounts import signed_amount
from tallymill.functions.keys import quoted, surrogate_key
from tallymill.layout import LEDGER_COLUMNS, LINE_KEY
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import is_broadcastable, join_lookup
from tallymill.operators.versions import get_latest_stored_versions
from tallymill.reports import dimensions
from tallymill.reports.fiscal import assign_fiscal_period
from tallymill.reports.tags import join_headers_and_tags
from tallymill.session import materialize
from tallymill.settings import Settings, tag_columns
from tallymill.sources.books import Books
from tallymill.sources.schemas import TABLES
from tallymill.sources.staging import drop_deleted, cast_exact_types

LEDGER_NET_AMOUNT = signed_amount("ledger_debit_amount", "ledger_credit_amount")

# Header columns dropped before the join because lines already have them or do not need them.
_HEADER_ONLY_COLUMNS = (
    "currency_id",
    "ledger_period_id",
    "total_ledger_debits",
    "total_ledger_credits",
    "synced_at",
)


def is_posted(settings: Settings) -> Column:
    """Return a predicate for headers with a posted status. It is null if the status is null."""
    return col("journal_entry_status").isin(list(settings.posted_statuses))


def get_posted_entries(books: Books) -> DataFrame:
    """Return the journal headers with a posted status."""
    return books.staged("journal_entry").filter(is_posted(books.settings))


def with_net_amounts(lines: DataFrame) -> DataFrame:
    """Add debit minus credit, in transaction currency and in ledger currency."""
    return lines.selectExpr(
        "*",
        f"{signed_amount('debit_amount', 'credit_amount')} AS net_amount",
        f"{LEDGER_NET_AMOUNT} AS ledger_net_amount",
    )


def with_account(df: DataFrame, books: Books) -> DataFrame:
    """Add the name, type and account set of the account in ``ledger_account_code``."""
    accounts = dimensions.get_unambiguous_accounts(books.staged("ledger_account"))
    return join_lookup(df, accounts, "ledger_account_code")


def with_ledger(df: DataFrame, books: Books) -> DataFrame:
    """Add the code, type and currency of the ledger in ``ledger_id``."""
    ledgers = dimensions.get_ledger_currencies(
        books.staged("ledger"), books.staged("company")
    )
    ledgers = dimensions.with_currency_code(ledgers, books, "ledger_currency")
    return join_lookup(df, ledgers, "ledger_id")


def get_posted_lines(
    books: Books,
    *,
    account: bool = False,
    company: bool = False,
    ledger: bool = False,
    fiscal: bool = False,
    tags: Sequence[str] = (),
) -> DataFrame:
    """Return posted journal lines with only the requested lookups joined.

    Spark prunes unused columns but cannot eliminate unused joins, so callers opt in to each lookup.
    There is one row per pair of line and posted header: source rows are not deduplicated, and
    unmatched lookups produce nulls.

    Accounts are joined before the lines are shuffled, so a filter on account type can be pushed
    below the shuffle. Header labels are joined after it. Amounts are also cast to decimal after the
    shuffle, where decimals would take three times the space.
    """
    lines = books.unrounded("journal_entry_line")
    if books.settings.current_versions:
        lines = get_latest_stored_versions(lines, LINE_KEY)
    lines = drop_deleted(lines).drop("synced_at")
    if account:
        lines = with_account(lines, books)
    lines = join_headers_and_tags(
        lines, get_posted_entries(books).drop(*_HEADER_ONLY_COLUMNS), books, tags
    )
    lines = with_net_amounts(cast_exact_types(lines, TABLES["journal_entry_line"]))
    if company:
        lines = join_lookup(
            lines, dimensions.get_company_labels(books.staged("company")), "company_id"
        )
    if ledger:
        lines = with_ledger(lines, books)
    if fiscal:
        lines = assign_fiscal_period(lines, books)
    return lines


def materialize_aggregates(
    lines: DataFrame, group_by: Sequence[str], *amount_columns: str
) -> DataFrame:
    """Sum the amount columns per group and materialize the result for use in place of the lines.

    A job that needs several summaries of the same lines then joins the journals only once.
    """
    totals = aggregate(
        lines, group_by, **{name: f"sum({name})" for name in amount_columns}
    )
    return materialize(totals, "condensed-ledger")


def general_ledger(books: Books) -> DataFrame:
    """Build the line-level report, with the fiscal and tag columns enabled in the settings.

    A broadcastable chart of accounts is joined last, to keep account names out of the shuffle.
    A larger one needs its own shuffle, so it is joined early, while the rows are still narrow.
    """
    settings = books.settings
    can_broadcast_accounts = is_broadcastable(books.staged("ledger_account"))
    lines = get_posted_lines(
        books,
        account=not can_broadcast_accounts,
        company=True,
        ledger=True,
        fiscal=settings.fiscal_calendar,
        tags=settings.ledger_tag_types,
    )
    if can_broadcast_accounts:
        lines = with_account(lines, books)
    lines = dimensions.with_currency_code(lines, books, "currency")
    lines = dimensions.with_journal_source_name(lines, books)
    lines = lines.selectExpr("*", f"{surrogate_key(LINE_KEY)} AS general_ledger_id")
    available_columns = set(lines.columns)
    column_order = [*LEDGER_COLUMNS, *tag_columns(settings.ledger_tag_types)]
    return lines.selectExpr(
        *(quoted(name) for name in column_order if name in available_columns)
    )
