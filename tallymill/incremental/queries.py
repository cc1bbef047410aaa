"""Backfill entry points that load the landed history in stages and return the result.

``target`` is the directory of the stored table. Backfills are idempotent: rerunning one on the same
target, even after an interruption, does not double-count.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import timestamp_literal, utc_date
from tallymill.incremental.balances import StoredBalances, find_restatements
from tallymill.incremental.entries import upsert_headers
from tallymill.incremental.ledger import refresh_ledger
from tallymill.layout import ENTRY_KEY
from tallymill.operators.frames import cast_decimals_to_double
from tallymill.session import scratch_path
from tallymill.sources.books import Source, open_books

# Default timestamp of the last accounting close.
LAST_CLOSE = datetime(2025, 7, 1, tzinfo=UTC)

_REFRESHED_COLUMNS = [
    "source_relation",
    "journal_entry_id",
    "journal_entry_line_index",
    "accounting_date",
    "company_id",
    "ledger_id",
    "ledger_account_code",
    "currency_id",
    "ledger_currency_id",
    "net_amount",
    "ledger_net_amount",
]


def restate_period_balances(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    closed_at: datetime = LAST_CLOSE,
) -> DataFrame:
    """Return the months reported at ``closed_at`` that were restated by late-arriving data."""
    books = open_books(spark, source)
    balances = StoredBalances(spark, target or scratch_path(spark, "balances"))
    balances.update(books, closed_at)
    current = balances.update(books)
    reported = balances.as_of(closed_at)
    return cast_decimals_to_double(
        find_restatements(reported, current, closed_at.date().replace(day=1))
    )
