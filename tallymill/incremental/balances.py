"""Incrementally maintained monthly balances that handle late-arriving and backdated postings."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.amounts import sum_or_zero
from tallymill.functions.dates import day
from tallymill.incremental.progress import (
    IncrementalUpdate,
    begin_update,
    first_version_after,
)
from tallymill.layout import SERIES_KEY
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.reports.balances import (
    BALANCE_KEY,
    monthly_activity,
    compute_monthly_balances,
)
from tallymill.reports.ledger import get_posted_lines
from tallymill.sources.books import JOURNAL_TABLES, Books
from tallymill.sources.deliveries import unused_by
from tallymill.sources.versioned import VersionedTable


class StoredBalances:
    """Monthly balances and the monthly activity log they are derived from, stored under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.activity = VersionedTable(spark, f"{path}/monthly_activity")
        self.balances = VersionedTable(spark, f"{path}/ledger_by_period")

    def update(self, books: Books, until: datetime | None = None) -> DataFrame:
        """Process new rows synced before ``until`` and return the updated balances.

        Updates are purely additive, so this only supports books in which every live row counts.
        """
        if books.settings.current_versions:
            raise ValueError(
                "amendments cannot be added on; refresh a stored ledger instead"
            )
        unused_cols = unused_by(SERIES_KEY)
        if update := begin_update(
            self.activity, books, JOURNAL_TABLES, until, without=unused_cols
        ):
            write = self.activity.append if update.before else self.activity.overwrite
            write(update.version, monthly_activity(_new_ledger_lines(books, update)))
        self.balances.overwrite(
            self.activity.latest_version(),
            compute_monthly_balances(self.activity.read()),
        )
        return self.balances.read()

    def as_of(self, timestamp: datetime) -> DataFrame | None:
        """Return the balances from the last update with a watermark at or before ``timestamp``."""
        return self.balances.read(before=first_version_after(self.activity, timestamp))


def _new_ledger_lines(books: Books, update: IncrementalUpdate) -> DataFrame:
    """Return new lines joined to any known header, plus old lines joined to new headers."""

    def join_lines(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        batch = books.with_landed(journal_entry=headers_df, journal_entry_line=lines_df)
        return get_posted_lines(batch, account=True, company=True, ledger=True)

    headers, lines = JOURNAL_TABLES
    if update.before is None:
        return join_lines(update.known(headers), update.known(lines))
    changed_keys = update.changed_entries()
    new_lines = join_lines(update.known(headers, changed_keys), update.new(lines))
    return new_lines.unionByName(
        join_lines(update.new(headers), update.old(lines, changed_keys))
    )


def find_restatements(
    old_df: DataFrame, new_df: DataFrame, reported_before: date
) -> DataFrame:
    """Return months starting before the cutoff whose net change or ending balance differs."""
    snapshots = union_by_name(
        balances.filter(f"period_first_day < {day(reported_before)}").selectExpr(
            *BALANCE_KEY,
            "period_net_change",
            "period_ending_balance",
            f"{is_new} AS is_new",
        )
        for balances, is_new in ((old_df, False), (new_df, True))
    )
    comparison = aggregate(
        snapshots,
        BALANCE_KEY,
        old_net_change=sum_or_zero("period_net_change", "NOT is_new"),
        new_net_change=sum_or_zero("period_net_change", "is_new"),
        old_ending_balance=sum_or_zero("period_ending_balance", "NOT is_new"),
        new_ending_balance=sum_or_zero("period_ending_balance", "is_new"),
    )
    return comparison.filter(
        "old_net_change <> new_net_change OR old_ending_balance <> new_ending_balance"
    )
