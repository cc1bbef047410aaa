"""Streaming jobs that reconcile journal headers and lines, which arrive separately."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    try_element_at,
    unix_micros,
)

from tallymill.functions.amounts import CENT
from tallymill.functions.dates import (
    MICROSECOND,
    epoch_micros,
    from_epoch_micros,
    time_bucket,
)
from tallymill.layout import ENTRY_KEY, LINE_KEY
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.keyed import KeySet
from tallymill.reports.ledger import LEDGER_NET_AMOUNT
from tallymill.sources.books import Books
from tallymill.sources.staging import drop_deleted
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.job import StreamJob
from tallymill.streaming.retractions import accumulate, track_versions


class EntryCompletionStream(StreamJob):
    """Tracks whether each entry has fully arrived and reconciles with its control totals.

    Each entry's state is a few running totals over its header and lines. New rows update the
    totals incrementally, without rereading the entry's other lines.
    """

    inputs = ("journal_entry", "journal_entry_line")

    _COUNTS = {
        "header_count": "is_header",
        "missing_totals": "is_header AND (debits IS NULL OR credits IS NULL)",
        "line_count": "NOT is_header",
    }
    _AMOUNTS = {
        "stated_debits": "if(is_header, debits, 0)",
        "stated_credits": "if(is_header, credits, 0)",
        "line_debits": "if(is_header, 0, debits)",
        "line_credits": "if(is_header, 0, credits)",
    }
    _STATE = f"""CASE
        WHEN header_count + line_count = 0 THEN 'withdrawn'
        WHEN header_count = 0 THEN 'awaiting header'
        WHEN line_count = 0 THEN 'awaiting lines'
        WHEN missing_totals > 0 THEN 'unverifiable'
        WHEN abs(stated_debits - line_debits) <= {CENT}
            AND abs(stated_credits - line_credits) <= {CENT} THEN 'complete'
        ELSE 'incomplete'
    END AS state"""

    @cached_property
    def parts(self) -> VersionedTable:
        return self.table("current_parts", [*LINE_KEY, "is_header"])

    @cached_property
    def entries(self) -> VersionedTable:
        return self.table("entry_totals", ENTRY_KEY)

    def rows(self) -> DataFrame:
        common_columns = [*ENTRY_KEY, "synced_at", "is_deleted"]
        headers = self.arriving("journal_entry").selectExpr(
            *common_columns,
            "true AS is_header",
            "total_ledger_debits AS debits",
            "total_ledger_credits AS credits",
        )
        lines = self.arriving("journal_entry_line").selectExpr(
            *common_columns,
            "false AS is_header",
            "ledger_debit_amount AS debits",
            "ledger_credit_amount AS credits",
            "journal_entry_line_index",
        )
        return union_by_name([headers, lines])

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = track_versions(self.parts, batch_id, batch_df)
        accumulate(
            self.entries, batch_id, changes, self._COUNTS, self._AMOUNTS, [self._STATE]
        )

    def result(self) -> DataFrame | None:
        if (entries := self.entries.read()) is None:
            return None
        return entries.filter("state <> 'withdrawn'").selectExpr(
            "source_relation",
            "journal_entry_id",
            "line_count",
            "line_debits",
            "line_credits",
            "state",
        )


class UnmatchedLinesStream(StreamJob):
    """Raises an alert for each line with no header synced within 24 hours before or after it.

    Unmatched lines are kept as pending and removed when a matching header arrives.
    :meth:`raise_alerts` emits alerts for those whose match window has expired. When called after
    catching up, it produces the same alerts regardless of file ingestion order.

    A continuously running job can instead set ``max_disorder``: the most a row's sync time may
    lag behind that of previously received rows. Each micro-batch then raises any alerts that are
    due and evicts headers too old to match a future line.

    Event time is tracked per connection, so one connection may lag arbitrarily behind the others.
    """

    patience = timedelta(hours=24)

    def __init__(
        self,
        books: Books,
        path: str,
        max_files_per_batch: int | None = None,
        max_disorder: timedelta | None = None,
    ) -> None:
        super().__init__(books, path, max_files_per_batch)
        self.max_disorder = max_disorder

    @cached_property
    def header_spans(self) -> VersionedTable:
        return self.table("header_spans")

    @cached_property
    def batch_times(self) -> VersionedTable:
        return self.table("batch_times")

    @cached_property
    def waiting(self) -> VersionedTable:
        return self.table("waiting_lines", [*ENTRY_KEY, "line_synced", "batch_id"])

    @cached_property
    def alerts(self) -> VersionedTable:
        return self.table("alerts", self.waiting.key)

    def rows(self) -> DataFrame:
        headers = drop_deleted(self.arriving("journal_entry")).selectExpr(
            *ENTRY_KEY, "true AS is_header", "synced_at AS header_synced"
        )
        lines = drop_deleted(self.arriving("journal_entry_line")).selectExpr(
            "source_relation",
            "journal_entry_id",
            "journal_entry_line_index",
            "synced_at AS line_synced",
            "ledger_account_code",
            f"{LEDGER_NET_AMOUNT} AS ledger_net_amount",
            "false AS is_header",
        )
        return union_by_name([lines, headers])

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        time_stats = aggregate(
            batch_df,
            ["source_relation"],
            first_slot=f"min({time_bucket('line_synced', self.patience)})",
            last_slot=f"max({time_bucket('line_synced', self.patience)})",
            last_header="unix_micros(max(header_synced))",
            last_row="unix_micros(max(coalesce(line_synced, header_synced)))",
        )
        self.batch_times.append(batch_id, time_stats)
        time_stats = (
            self.batch_times.written_by(batch_id)
            .filter("last_row IS NOT NULL")
            .collect()
        )
        new_spans = self._spans(batch_df.filter("is_header"))
        self.header_spans.append(
            batch_id, new_spans, retain=self._still_needed(time_stats)
        )

        lines = batch_df.filter("NOT is_header").drop("is_header", "header_synced")
        lines = lines.selectExpr("*", f"{batch_id}L AS batch_id")
        # Spans are stored sorted by slot, so this range filter skips files for other days.
        slots = [
            slot
            for row in time_stats
            for slot in (row.first_slot, row.last_slot)
            if slot is not None
        ]
        slot_filter = col("slot").between(
            min(slots, default=0) - 1, max(slots, default=0) + 1
        )
        spans = self.header_spans.read(batch_id + 1, KeySet(lines, ENTRY_KEY)).filter(
            slot_filter
        )
        self.waiting.replace(
            batch_id, self._match(lines, spans, "left_anti"), self._settled(batch_id)
        )
        if self.max_disorder is not None:
            latest_syncs = {
                row.source_relation: from_epoch_micros(row.last_row)
                for row in time_stats
            }
            self.raise_alerts(
                {name: time - self.max_disorder for name, time in latest_syncs.items()}
            )

    def _still_needed(self, time_stats: Sequence[Row]) -> Column:
        """Return a predicate for spans that could match a line in this or a later batch."""
        if self.max_disorder is None:
            return lit(True)
        latest = _lookup_by_connection(
            {row.source_relation: row.last_row for row in time_stats}
        )
        first_slot = _lookup_by_connection(
            {row.source_relation: row.first_slot for row in time_stats}
        )
        is_recent = col("covered_to") >= latest - self.max_disorder // MICROSECOND
        return latest.isNull() | is_recent | (col("slot") >= first_slot - 1)

    def _settled(self, batch_id: int) -> DataFrame | None:
        """Return the pending lines that match a new header or already have an alert."""
        if (pending := self.waiting.read(before=batch_id)) is None:
            return None
        matched = self._match(
            pending, self.header_spans.written_by(batch_id), "left_semi"
        )
        alerted = self.alerts.read_keys(pending)
        return matched if alerted is None else matched.unionByName(alerted)

    def headers_synced_until(self) -> dict[str, datetime]:
        """Return the latest header sync time for each connection with an ingested header."""
        if (time_stats := self.batch_times.read()) is None:
            return {}
        latest_syncs = aggregate(
            time_stats, ["source_relation"], latest="max(last_header)"
        ).dropna()
        return {
            connection: from_epoch_micros(latest)
            for connection, latest in latest_syncs.collect()
        }

    def raise_alerts(
        self, as_of: datetime | Mapping[str, datetime] | None = None
    ) -> Self:
        """Append alerts for overdue lines, assuming all rows synced before ``as_of`` are ingested.

        ``as_of`` may be given per connection, in which case lines from omitted connections stay
        pending. If it is None, the feed is treated as complete and every pending line is overdue.
        """
        if (overdue := self.waiting.read()) is None:
            return self
        deadline = unix_micros("line_synced") + self.patience // MICROSECOND
        if isinstance(as_of, datetime):
            overdue = overdue.filter(deadline < epoch_micros(as_of))
        elif as_of is not None:
            overdue = overdue.filter(
                deadline
                < _lookup_by_connection({c: epoch_micros(as_of[c]) for c in as_of})
            )
        if (existing_alerts := self.alerts.read()) is not None:
            join_key = self.waiting.key
            overdue = overdue.join(
                existing_alerts.selectExpr(*join_key).distinct(), join_key, "left_anti"
            )
        self.alerts.append(self.alerts.next_version(), overdue)
        return self

    def result(self) -> DataFrame | None:
        if (alerts := self.alerts.read()) is None:
            return None
        return alerts.selectExpr(
            "source_relation",
            "journal_entry_id",
            "journal_entry_line_index",
            "line_synced",
            "ledger_account_code",
            "ledger_net_amount",
        )

    def _spans(self, headers: DataFrame) -> DataFrame:
        """Aggregate headers by entry and day into the range of line sync times they match."""
        tolerance_micros = self.patience // MICROSECOND
        return aggregate(
            headers,
            [*ENTRY_KEY, f"{time_bucket('header_synced', self.patience)} AS slot"],
            covered_from=f"unix_micros(min(header_synced)) - {tolerance_micros}",
            covered_to=f"unix_micros(max(header_synced)) + {tolerance_micros}",
        ).sortWithinPartitions("slot")

    def _match(self, lines: DataFrame, spans: DataFrame, how: str) -> DataFrame:
        """Join lines to spans by entry and day, which bounds the fan-out from resent headers."""
        exploded_spans = spans.selectExpr(
            "journal_entry_id AS header_id",
            "source_relation AS header_connection",
            "covered_from",
            "covered_to",
            "explode(array(slot - 1, slot, slot + 1)) AS line_slot",
        )
        join_condition = expr(
            f"""journal_entry_id = header_id AND source_relation = header_connection
            AND {time_bucket("line_synced", self.patience)} = line_slot
            AND unix_micros(line_synced) BETWEEN covered_from AND covered_to"""
        )
        return lines.join(exploded_spans, join_condition, how)


def _lookup_by_connection(values: Mapping[str, int | None]) -> Column:
    """Look up the value for each row's connection, returning null if there is none."""
    literals = (lit(item) for pair in values.items() for item in pair)
    return try_element_at(
        create_map(*literals).cast("map<string, bigint>"), "source_relation"
    )
