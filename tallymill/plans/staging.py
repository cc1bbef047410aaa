"""Publish the staging layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.frames import aggregate, union_by_name
from tallymill.session import run_concurrently
from tallymill.sources.books import Books, Source, open_job_books
from tallymill.sources.stores import Target, resolve_target_store

# Avoids name collisions when staged and source tables share a location.
STAGED_PREFIX = "stg_"


def register_staging_views(books: Books) -> None:
    """Register every enabled table as a temporary view named ``stg_<name>``."""
    for table in books.tables:
        books.staged(table.name).createOrReplaceTempView(STAGED_PREFIX + table.name)


def stage_all_sources(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write every enabled table as ``stg_<name>`` and return row counts per table and connection.

    Staged rows are counted from the written output, so the counts also verify the write.
    """
    books = open_job_books(spark, source)
    store = resolve_target_store(spark, target)

    def stage_table(name: str) -> DataFrame:
        staged = store.write(STAGED_PREFIX + name, books.staged(name))
        key_exprs = [f"'{name}' AS table_name", "source_relation"]
        raw = books.landed(name).selectExpr(*key_exprs, "true AS is_raw", "is_deleted")
        return union_by_name(
            [raw, staged.selectExpr(*key_exprs, "false AS is_raw", "synced_at")]
        )

    results = run_concurrently(
        spark, {table.name: partial(stage_table, table.name) for table in books.tables}
    )
    return aggregate(
        union_by_name(results.values()),
        ["table_name", "source_relation"],
        raw_rows="count_if(is_raw)",
        deleted_rows="count_if(is_deleted)",
        staged_rows="count_if(NOT is_raw)",
        last_synced="max(synced_at)",
    )
