"""Streaming entry points. Each processes all available data, stops and returns its result table.

``target`` is the job's folder. Rerunning a stream with the same target processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.frames import cast_decimals_to_double
from tallymill.session import scratch_path
from tallymill.sources.books import Books, Source, open_books
from tallymill.streaming.entries import EntryCompletionStream, UnmatchedLinesStream
from tallymill.streaming.ledger import LedgerStream, MonthlyActivityStream


def _prepare_stream(
    spark: SparkSession, source: Source, target: str | None
) -> tuple[Books, str]:
    return open_books(spark, source), target or scratch_path(spark, "stream")


def stream_general_ledger(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append incoming lines to the general ledger and return it."""
    return cast_decimals_to_double(
        LedgerStream(*_prepare_stream(spark, source, target)).catch_up().result()
    )


def stream_monthly_activity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return monthly account totals reflecting new, resent, updated and deleted lines."""
    return cast_decimals_to_double(
        MonthlyActivityStream(*_prepare_stream(spark, source, target))
        .catch_up()
        .result()
    )


def stream_entry_completion(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Report whether each entry has fully arrived and reconciles with its control totals."""
    return cast_decimals_to_double(
        EntryCompletionStream(*_prepare_stream(spark, source, target))
        .catch_up()
        .result()
    )


def stream_unmatched_lines(
    spark: SparkSession, source: Source, target: str | None = None, final: bool = False
) -> DataFrame:
    """Return an alert for each line with no header synced within 24 hours of it.

    A line stays pending until the header feed passes the end of its match window, since its header
    may arrive in a later run. A ``final`` run raises alerts for all pending lines. A run without a
    target is always final.
    """
    job = UnmatchedLinesStream(*_prepare_stream(spark, source, target)).catch_up()
    as_of = None if final or target is None else job.headers_synced_until()
    return cast_decimals_to_double(job.raise_alerts(as_of).result())
