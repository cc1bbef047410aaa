"""Ready-to-run staging queries. They do not filter by status or deduplicate."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.frames import cast_decimals_to_double
from tallymill.sources.books import Source, open_books
from tallymill.sources.connections import Connection
from tallymill.sources.schemas import TABLES
from tallymill.sources.stores import Folder, Target, resolve_target_store


def stage_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Return the non-deleted rows of any source table, with staged column names."""
    return cast_decimals_to_double(open_books(spark, source).staged(name))


def stage_journal_entry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full journal history, including entries that are excluded from reports."""
    return stage_table(spark, source, "journal_entry")


def stage_journal_entry_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return all non-deleted journal lines, regardless of the state of their headers."""
    return stage_table(spark, source, "journal_entry_line")


def stage_journal_entry_line_worktag(spark: SparkSession, source: Source) -> DataFrame:
    """Return all non-deleted links between journal lines and worktags."""
    return stage_table(spark, source, "journal_entry_line_worktag")


def stage_business_plan_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return all non-deleted plans, including lifetime project budgets."""
    return stage_table(spark, source, "business_plan_detail")


def stage_business_plan_entry_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return all non-deleted plan lines, including summary lines."""
    return stage_table(spark, source, "business_plan_entry_line")


def stage_business_plan_line_worktag(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per plan line to worktag link, whether stored in a link table or in arrays."""
    return stage_table(spark, source, "business_plan_line_worktag")


def load_csv_table(
    spark: SparkSession,
    folder: str,
    name: str,
    target: Target = None,
    multiline: bool = True,
    mixed_headers: bool = False,
) -> DataFrame:
    """Load a source table from ``<folder>/<name>.csv`` into a typed table.

    Columns are matched by header name and parsed with the declared types. Rows are written raw,
    including soft-deleted ones, so the target can be used as a source. Large files are parsed in
    parallel. See :class:`Folder` for ``multiline`` and ``mixed_headers``.
    """
    table = TABLES[name]
    csv_store = Folder(folder, "csv", multiline=multiline, mixed_headers=mixed_headers)
    raw_df = Connection(csv_store).read(spark, table)
    return resolve_target_store(spark, target).write(table.stored_as or name, raw_df)
