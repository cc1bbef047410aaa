"""Maintain a table with the latest state of each journal header."""

from pyspark.sql import DataFrame

from tallymill.layout import ENTRY_KEY
from tallymill.operators.frames import aggregate
from tallymill.sources.versioned import VersionedTable

_STATE = [
    "journal_entry_status",
    "accounting_date",
    "company_id",
    "total_ledger_debits",
    "total_ledger_credits",
    "is_deleted",
]


def upsert_headers(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert landed headers into a table keyed by entry, retaining deletions as soft deletes.

    The row with the latest sync time wins, so batches can be replayed or arrive out of order.
    """
    headers = batch_df.selectExpr(
        *ENTRY_KEY, *_STATE, "synced_at AS first_synced", "synced_at AS last_synced"
    )
    if (existing := table.read_keys(headers)) is not None:
        headers = headers.unionByName(existing)
    merged = aggregate(
        headers,
        ENTRY_KEY,
        state=f"max_by(struct({', '.join(_STATE)}), last_synced)",
        first_synced="min(first_synced)",
        last_synced="max(last_synced)",
    )
    table.replace(
        table.next_version(),
        merged.selectExpr(
            "source_relation",
            "journal_entry_id",
            "state.*",
            "first_synced",
            "last_synced",
        ),
    )
