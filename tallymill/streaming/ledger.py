"""Streaming jobs that incrementally update the general ledger and its monthly totals."""

from functools import cached_property

from pyspark.sql import DataFrame

from tallymill.functions.dates import ACCOUNTING_MONTH
from tallymill.layout import ACCOUNT_KEY, ENTRY_KEY, LINE_KEY
from tallymill.operators.frames import union_by_name
from tallymill.operators.keyed import KeySet
from tallymill.reports.ledger import (
    LEDGER_NET_AMOUNT,
    get_posted_entries,
    get_posted_lines,
    with_ledger,
)
from tallymill.session import materialize, run_concurrently
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.job import StreamJob
from tallymill.streaming.retractions import accumulate, track_versions

_LEDGER_COLUMNS = [
    "source_relation",
    "journal_entry_id",
    "journal_entry_line_index",
    "accounting_date",
    "company_id",
    "company_name",
    "ledger_id",
    "journal_source_id",
    "ledger_account_code",
    "ledger_account_name",
    "currency_id",
    "ledger_currency_id",
    "net_amount",
    "ledger_net_amount",
]


class LedgerStream(StreamJob):
    """Appends incoming lines to a ledger table, using the batch report's enrichment logic.

    Non-deleted lines without a non-deleted header of any status are quarantined instead. They are
    released when their header arrives, so a line that arrives before its header is not lost.
    """

    @cached_property
    def ledger(self) -> VersionedTable:
        return self.table("general_ledger")

    @cached_property
    def quarantine(self) -> VersionedTable:
        return self.table("quarantine", [*ENTRY_KEY, "batch_id"])

    def rows(self) -> DataFrame:
        lines = self.arriving_live_lines().selectExpr("*", "false AS is_header")
        headers = self.arriving("journal_entry").selectExpr(
            *ENTRY_KEY, "true AS is_header"
        )
        return union_by_name([lines, headers])

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.filter("NOT is_header").drop("is_header")
        lines = lines.selectExpr("*", f"{batch_id}L AS batch_id")
        books = self.books_for(KeySet(batch_df, ENTRY_KEY))
        materialized_headers = materialize(
            books.unrounded("journal_entry"), "batch-headers"
        )
        books = books.with_landed(journal_entry=materialized_headers)
        headers = books.staged("journal_entry").selectExpr(*ENTRY_KEY)
        orphan_lines = lines.join(headers, ENTRY_KEY, "left_anti")
        released = (
            self.quarantine.read(batch_id, KeySet(headers, ENTRY_KEY))
            if batch_id
            else None
        )

        books = books.with_landed(
            journal_entry_line=union_by_name([lines, released]) if batch_id else lines
        )
        posted = get_posted_lines(books, account=True, company=True, ledger=True)
        run_concurrently(
            books.spark,
            {
                "ledger": lambda: self.ledger.append(
                    batch_id, posted.selectExpr(*_LEDGER_COLUMNS)
                ),
                "quarantine": lambda: self.quarantine.replace(
                    batch_id, orphan_lines, cleared=released
                ),
            },
        )

    def result(self) -> DataFrame | None:
        return self.ledger.read()

    def quarantined(self) -> DataFrame | None:
        """Return the lines that are still waiting for a header."""
        orphan_lines = self.quarantine.read()
        return None if orphan_lines is None else orphan_lines.drop("batch_id")


class MonthlyActivityStream(StreamJob):
    """Maintains monthly account totals from new, resent, updated and deleted lines.

    Each line is stored with its aggregation key, so an update retracts the old amount from the
    correct total even if the master data has since changed. When a header arrives, the
    aggregation keys of its entry's stored lines are recomputed.
    """

    @cached_property
    def lines(self) -> VersionedTable:
        return self.table("current_lines", LINE_KEY)

    @cached_property
    def totals(self) -> VersionedTable:
        return self.table("monthly_activity", [*ACCOUNT_KEY, "month"])

    def rows(self) -> DataFrame:
        lines = self.arriving("journal_entry_line").selectExpr(
            *LINE_KEY,
            "ledger_account_code",
            f"{LEDGER_NET_AMOUNT} AS amount",
            "synced_at",
            "is_deleted",
            "false AS is_header",
        )
        headers = self.arriving("journal_entry").selectExpr(
            *ENTRY_KEY, "true AS is_header"
        )
        return union_by_name([lines, headers])

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.filter("NOT is_header").drop("is_header")
        if batch_id:
            affected_lines = self.lines.read(
                batch_id, KeySet(batch_df.filter("is_header"), ENTRY_KEY)
            )
            lines = lines.unionByName(affected_lines.selectExpr(*lines.columns))
        entry_keys = KeySet(batch_df, ENTRY_KEY) if batch_id else None
        books = self.books_for(entry_keys).with_settings(current_versions=True)
        headers = with_ledger(get_posted_entries(books), books).selectExpr(
            *ENTRY_KEY,
            "company_id",
            "ledger_currency_id",
            f"{ACCOUNTING_MONTH} AS month",
            "true AS is_posted",
        )
        changes = track_versions(
            self.lines, batch_id, lines.join(headers, ENTRY_KEY, "left")
        )
        accumulate(
            self.totals,
            batch_id,
            changes.filter("is_posted"),
            counts={"line_count": "true"},
            amounts={"net_change": "amount"},
        )

    def result(self) -> DataFrame | None:
        totals = self.totals.read()
        return None if totals is None else totals.filter("line_count > 0")
