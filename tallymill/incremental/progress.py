"""Progress tracking for incremental loads from the journal tables.

Each table stores sorted journal copies alongside its data. An update logs the last delivery of each
journal and its sync-time watermark. Rows in a new delivery are new regardless of sync time, so they
may arrive out of order. The table commits with the version of its log entry, and log entries with
no commit are aborted attempts. If a journal copy is rebuilt, the table is rebuilt too.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from tallymill.functions.dates import epoch_micros
from tallymill.layout import ENTRY_KEY
from tallymill.operators.frames import union_by_name
from tallymill.operators.keyed import KeySet
from tallymill.session import run_concurrently
from tallymill.sources.books import Books
from tallymill.sources.deliveries import JournalCopy
from tallymill.sources.versioned import VersionedTable

_MAX_WATERMARK = 2**63 - 1


@dataclass(frozen=True)
class IncrementalUpdate:
    """Inputs to one update. ``before`` is the previous log entry, or None for a full rebuild."""

    version: int
    copies: Mapping[str, JournalCopy]
    until: int
    before: Row | None

    def known(self, table_name: str, entry_keys: KeySet | None = None) -> DataFrame:
        """Return the rows processed by this update or an earlier one."""
        return self._rows(table_name, entry_keys, "true")

    def old(self, table_name: str, entry_keys: KeySet | None = None) -> DataFrame:
        """Return the rows processed by earlier updates."""
        return self._rows(table_name, entry_keys, self._is_old(table_name))

    def new(self, table_name: str) -> DataFrame:
        """Return the rows processed for the first time by this update."""
        return self._rows(table_name, None, f"NOT ({self._is_old(table_name)})")

    def changed_entries(self) -> KeySet:
        """Return the keys of entries with a new row in any input table."""
        return KeySet(
            union_by_name(self.new(name).select(ENTRY_KEY) for name in self.copies),
            ENTRY_KEY,
        )

    def _is_old(self, table_name: str) -> str:
        if self.before is None:
            return "false"
        return f"delivery <= {self.before[table_name]} AND {_synced_before(self.before.until)}"

    def _rows(
        self, table_name: str, entry_keys: KeySet | None, condition: str
    ) -> DataFrame:
        df = self.copies[table_name].read(entry_keys).filter(_synced_before(self.until))
        return df.filter(condition).drop("delivery")


def begin_update(
    table: VersionedTable,
    books: Books,
    inputs: Sequence[str],
    until: datetime | None = None,
    without: Sequence[str] = (),
) -> IncrementalUpdate | None:
    """Log and return an update for unprocessed rows synced before ``until`` (unbounded if None).

    ``inputs`` lists the source journal tables and ``without`` lists the columns to exclude.
    Returns None if the table is up to date or its watermark is already past ``until``.
    """
    log = _get_progress_table(table)
    watermark = _MAX_WATERMARK if until is None else epoch_micros(until)
    committed_version = table.latest_version()
    previous = (
        None if committed_version is None else log.written_by(committed_version).first()
    )
    if previous and watermark < previous.until:
        return None

    spark = books.spark
    copies = {
        name: JournalCopy(spark, f"{table.path}/{name}", name, without)
        for name in inputs
    }
    ranges = run_concurrently(
        spark, {name: partial(copies[name].catch_up, books) for name in inputs}
    )
    if previous and any(
        name not in previous or previous[name] < ranges[name].first for name in inputs
    ):
        previous = None
    if (
        previous
        and watermark == previous.until
        and all(previous[name] == ranges[name].last for name in inputs)
    ):
        return None

    version = log.next_version()
    log_entry = {"step": version, "until": watermark} | {
        name: ranges[name].last for name in inputs
    }
    one_row = spark.range(0, 1, numPartitions=1)
    log.append(
        version,
        one_row.selectExpr(*(f"{log_entry[name]}L AS {name}" for name in log_entry)),
    )
    return IncrementalUpdate(version, copies, watermark, previous)


def first_version_after(table: VersionedTable, timestamp: datetime) -> int:
    """Return the version after the last one with a watermark at or before ``timestamp``, or 0."""
    prior_updates = (
        _get_progress_table(table).read().filter(f"until <= {epoch_micros(timestamp)}")
    )
    return prior_updates.selectExpr("coalesce(max(step) + 1, 0)").first()[0]


def _get_progress_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(table.spark, f"{table.path}/progress")


def _synced_before(micros: int) -> str:
    if micros == _MAX_WATERMARK:
        return "true"
    return f"synced_at IS NOT NULL AND synced_at < timestamp_micros({micros})"
