"""General ledger history (SCD Type 2): every version of each line with its validity interval."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tallymill.functions.dates import timestamp_literal
from tallymill.layout import ENTRY_KEY, LINE_KEY
from tallymill.operators.ordered import build_validity_intervals
from tallymill.reports.ledger import is_posted, with_ledger, with_net_amounts
from tallymill.sources.books import Books

_HEADER_VALUE_COLUMNS = ("accounting_date", "company_id", "ledger_id")
_LINE_VALUE_COLUMNS = (
    "ledger_account_code",
    "currency_id",
    "net_amount",
    "ledger_net_amount",
)


def build_ledger_history(books: Books) -> DataFrame:
    """Return one row per line and maximal interval in which it is in the ledger and unchanged.

    At any point in time, the latest synced version of a header or line applies. ``valid_from`` is
    inclusive; ``valid_to`` is exclusive and null for open intervals. Lookups use current master data.

    Unchanged versions of headers and lines are dropped before the join. Every boundary of an
    interval overlap then marks a change to the ledger line, so the overlaps need no merging.
    """
    not_deleted = ~col("is_deleted")
    is_active = not_deleted & is_posted(books.settings)
    headers = _spans(
        books.landed("journal_entry"), ENTRY_KEY, _HEADER_VALUE_COLUMNS, is_active
    )
    headers = headers.withColumnsRenamed(
        {"valid_from": "posted_from", "valid_to": "posted_to"}
    )
    lines = _spans(
        with_net_amounts(books.landed("journal_entry_line")),
        LINE_KEY,
        _LINE_VALUE_COLUMNS,
        not_deleted,
    )
    overlaps = lines.join(with_ledger(headers, books), ENTRY_KEY).selectExpr(
        "source_relation",
        "journal_entry_id",
        "journal_entry_line_index",
        "greatest(valid_from, posted_from) AS valid_from",
        "least(valid_to, posted_to) AS valid_to",
        *_HEADER_VALUE_COLUMNS,
        "ledger_account_code",
        "currency_id",
        "ledger_currency_id",
        "net_amount",
        "ledger_net_amount",
    )
    return overlaps.filter("valid_to IS NULL OR valid_from < valid_to")


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the ledger using only its history."""
    as_of_sql = timestamp_literal(timestamp)
    snapshot = history.filter(
        f"valid_from <= {as_of_sql} AND (valid_to IS NULL OR valid_to > {as_of_sql})"
    )
    return snapshot.drop("valid_from", "valid_to")


def _spans(
    df: DataFrame, key: Sequence[str], value_columns: Sequence[str], is_active: Column
) -> DataFrame:
    """Return the intervals in which a key's latest version is active and has unchanged values."""
    versions = df.filter("synced_at IS NOT NULL").select(
        *key, "synced_at", when(is_active, struct(*value_columns)).alias("state")
    )
    intervals = build_validity_intervals(versions, key, "synced_at", "state")
    return intervals.filter("state IS NOT NULL").select(
        *key, "valid_from", "valid_to", "state.*"
    )
