"""Access to the staged source tables and their report settings."""

from __future__ import annotations

import copy
import dataclasses
import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.frames import union_by_name
from tallymill.operators.joins import prepare_for_skew_join
from tallymill.operators.versions import get_latest_stored_versions
from tallymill.session import apply_job_settings
from tallymill.settings import STANDARD_SETTINGS, Settings
from tallymill.sources.connections import Connection, Sources
from tallymill.sources.landed import FileSelection
from tallymill.sources.schemas import TABLES, Table
from tallymill.sources.staging import (
    drop_deleted,
    cast_exact_types,
    standardize_columns,
    explode_plan_tags,
)
from tallymill.sources.stores import Catalog, as_store

JOURNAL_TABLES = ("journal_entry", "journal_entry_line")
PLAN_LINKS = TABLES["business_plan_line_worktag"]


class Books:
    """Provides source tables as lazily loaded DataFrames. Unused tables do not need to exist.

    Args:
        spark: The Spark session used for reads.
        source: The source connections, or the path of a directory that contains each table as
            ``<name>.parquet`` with its declared types.
        settings: The report configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Sources | str | os.PathLike,
        settings: Settings = Settings(),
    ) -> None:
        if not isinstance(source, Sources):
            source = Sources([Connection(os.fspath(source), exact_types=True)])
        self.spark = apply_job_settings(spark)
        self.sources = source
        self.settings = settings
        self._opened: dict[str, DataFrame] = {}
        self._stand_ins: dict[str, DataFrame] = {}
        self._staged: dict[str, DataFrame] = {}

    @property
    def tables(self) -> list[Table]:
        """The source tables enabled by the settings."""
        return [table for table in TABLES.values() if table.is_enabled(self.settings)]

    @property
    def staged_tables(self) -> list[Table]:
        """The enabled tables, plus the plan tag links when derived from an array column."""
        has_tag_arrays = (
            self.settings.business_plans and not self.settings.plan_tag_table
        )
        return [*self.tables, PLAN_LINKS] if has_tag_arrays else self.tables

    def landed(self, name: str) -> DataFrame:
        """Return all rows with staged column names, including soft-deleted and superseded rows."""
        return cast_exact_types(self.unrounded(name), TABLES[name])

    def unrounded(self, name: str) -> DataFrame:
        """Return the rows of :meth:`landed` with numeric columns still in their source types."""
        if name in self._stand_ins:
            return self._stand_ins[name]
        if name not in self._opened:
            table = TABLES[name]
            self._opened[name] = standardize_columns(
                self.sources.read(self.spark, table), table
            )
        return self._opened[name]

    def lands_in_folders(self, name: str) -> bool:
        """Return whether a table is read entirely from plain files not managed by a catalog."""
        stores = (connection.store for connection in self.sources.connections)
        return name not in self._stand_ins and not any(
            isinstance(s, Catalog) for s in stores
        )

    def landed_files(self, name: str) -> DataFrame:
        """Return ``landed_file`` and ``landed_at`` for each of a table's current files."""
        if name in self._stand_ins:
            raise ValueError(
                f"the rows that stand in for {name} have no files to keep track of"
            )
        return union_by_name(
            conn.files(self.spark, TABLES[name]) for conn in self.sources.connections
        )

    def in_files(self, name: str, files: FileSelection) -> DataFrame:
        """Read the current contents of the selected files, with the schema of :meth:`unrounded`."""
        return standardize_columns(
            self.sources.read(self.spark, TABLES[name], files=files), TABLES[name]
        )

    def streams_by_file(self, name: str) -> bool:
        """Return whether a table's new files should be batch-read instead of streamed as rows."""
        stores = (
            as_store(conn.store) for conn in self.sources.replicating(TABLES[name])
        )
        return self.lands_in_folders(name) and any(
            store.may_need_cutting for store in stores
        )

    def arriving_files(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Return the rows of :meth:`landed_files` as a streaming DataFrame."""
        connections = self.sources.replicating(TABLES[name])
        return union_by_name(
            conn.arriving_files(self.spark, TABLES[name], options)
            for conn in connections
        )

    def arriving(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Return the rows of :meth:`landed` as a streaming DataFrame."""
        table = TABLES[name]
        return cast_exact_types(
            standardize_columns(self.sources.read(self.spark, table, options), table),
            table,
        )

    def staged(self, name: str) -> DataFrame:
        """Return a table's non-deleted rows, deduplicated to the latest version if configured."""
        if name not in self._staged:
            self._staged[name] = self._stage(TABLES[name])
        return self._staged[name]

    def with_settings(self, **changes: Any) -> Books:
        """Return a copy with the given settings overridden."""
        return self._variant(settings=dataclasses.replace(self.settings, **changes))

    def with_landed(self, **tables: DataFrame) -> Books:
        """Return a copy with the named landed tables overridden by the given DataFrames."""
        return self._variant(_stand_ins={**self._stand_ins, **tables})

    def reopened(self) -> Books:
        """Return a copy that reloads its tables to pick up files added since the first read."""
        return self._variant(_opened={})

    def _stage(self, table: Table) -> DataFrame:
        if table is PLAN_LINKS and not self.settings.plan_tag_table:
            return explode_plan_tags(self.staged("business_plan_entry_line"))
        df = self.landed(table.name)
        if table.versioned and self.settings.current_versions:
            key = [*table.staged_names(table.key), "source_relation"]
            df = prepare_for_skew_join(get_latest_stored_versions(df, key), key[0])
        return drop_deleted(df)

    def _variant(self, **attributes: Any) -> Books:
        books = copy.copy(self)
        vars(books).update(attributes, _staged={})
        return books


Source = Books | Sources | str | os.PathLike


def open_books(
    spark: SparkSession,
    source: Source,
    defaults: Settings = Settings(),
    **overrides: Any,
) -> Books:
    """Return the :class:`Books` for a query.

    ``source`` is either a location, read with the query's ``defaults``, or a :class:`Books` with
    its own settings. ``overrides`` are settings the query requires and are applied in both cases.
    """
    books = source if isinstance(source, Books) else Books(spark, source, defaults)
    return books.with_settings(**overrides)


def open_job_books(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> Books:
    """Open the books for a job over all enabled tables, defaulting to the standard settings."""
    overrides = dataclasses.asdict(settings) if settings else {}
    return open_books(spark, source, STANDARD_SETTINGS, **overrides)
