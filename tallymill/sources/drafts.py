"""All-or-nothing table replacement: a failure leaves the existing tables intact for readers.

New tables are written to a temporary location next to the existing ones. They are renamed into
place only after all writes complete, and a failed rename rolls back the earlier ones. The files of
a replaced table are retained, since only their owner knows when they are safe to delete. Each table
supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import TYPE_CHECKING, Any, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallymill.session import hadoop_path

if TYPE_CHECKING:
    from tallymill.sources.stores import Catalog, Folder, Store

# Spark ignores names that start with an underscore when it lists a directory.
DRAFT_PREFIX = "_draft-"
REPLACED_FOLDER = "_replaced"
BUILDS_FOLDER = "_builds"
COMPLETE_MARKER = "_COMPLETE"

_publish_lock = threading.Lock()


class Draft(ABC):
    """Context manager that publishes a store's replacement tables together on exit, or not at all.

    DataFrames returned by :meth:`write` are readable until exit. Afterwards, use ``published``.
    """

    def __init__(self, spark: SparkSession, store: Store) -> None:
        self.spark = spark
        self.store = store
        self.stamp = f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:6]}"
        self.published: dict[str, DataFrame] = {}
        self._schemas: dict[str, StructType] = {}

    @abstractmethod
    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a replacement table and return a DataFrame that reads it back."""

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        if exc_type:
            self._discard()
            return
        with _publish_lock:
            self._switch()
        for name, schema in self._schemas.items():
            self.published[name] = self.store.read(self.spark, name, schema)

    def _rename_all(
        self, renames: Sequence[tuple[str, str]], if_undone: Callable[[], None]
    ) -> None:
        for index, (src, dst) in enumerate(renames):
            try:
                self._rename(src, dst)
            except Exception:
                for prev_src, prev_dst in reversed(renames[:index]):
                    self._rename(prev_dst, prev_src)
                if_undone()
                raise

    @abstractmethod
    def _rename(self, src: str, dst: str) -> None: ...

    @abstractmethod
    def _switch(self) -> None: ...

    @abstractmethod
    def _discard(self) -> None: ...


class FolderDraft(Draft):
    """A draft written to a hidden directory. Replaced tables are moved to ``_replaced/<stamp>``.

    A completion marker is written before the first rename. If the process crashes mid-publish, the
    next run that writes one of the draft's tables completes the remaining renames first.
    """

    def __init__(self, spark: SparkSession, store: Folder) -> None:
        super().__init__(spark, store)
        self._root = store.path.rstrip("/")
        self._hidden = self._draft_folder(self.stamp)
        self._files, _ = hadoop_path(spark, store.path)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        with _publish_lock:
            self._finish_interrupted(name)
        self._hidden.create(name, df, partition_by)
        self._schemas[name] = df.schema
        return self._hidden.read(self.spark, name, df.schema)

    def _finish_interrupted(self, name: str) -> None:
        marker_pattern = self._path(f"{self._root}/{DRAFT_PREFIX}*/{COMPLETE_MARKER}")
        for marker in self._files.globStatus(marker_pattern) or []:
            stamp = marker.getPath().getParent().getName().removeprefix(DRAFT_PREFIX)
            if self._files.exists(self._path(self._draft_folder(stamp).location(name))):
                self._rename_all(self._moves(stamp), if_undone=lambda: None)

    def _switch(self) -> None:
        self._files.create(self._path(f"{self._hidden.path}/{COMPLETE_MARKER}")).close()
        self._rename_all(self._moves(self.stamp), if_undone=self._discard)
        self._discard()
        for name in self._schemas:
            self.spark.catalog.refreshByPath(self.store.location(name))

    def _moves(self, stamp: str) -> list[tuple[str, str]]:
        """Return the (source, destination) renames that publish a draft's remaining tables."""
        draft_path = self._draft_folder(stamp).path
        renames = []
        entries = self._files.listStatus(self._path(draft_path))
        for table in sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        ):
            target_path = f"{self._root}/{table}"
            if self._files.exists(self._path(target_path)):
                renames.append(
                    (target_path, f"{self._root}/{REPLACED_FOLDER}/{stamp}/{table}")
                )
            renames.append((f"{draft_path}/{table}", target_path))
        return renames

    def _rename(self, src: str, dst: str) -> None:
        self._files.mkdirs(self._path(dst).getParent())
        if not self._files.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def _discard(self) -> None:
        self._files.delete(self._path(self._hidden.path), True)

    def _draft_folder(self, stamp: str) -> Folder:
        return dataclasses.replace(
            self.store, path=f"{self._root}/{DRAFT_PREFIX}{stamp}"
        )

    def _path(self, location: str) -> Any:
        return hadoop_path(self.spark, location)[1]


class CatalogDraft(Draft):
    """A draft written to temporary table names, with its files in the schema's ``_builds/<stamp>``.

    Publishing is a metadata-only rename in the catalog. This suits object stores and lets in-flight
    queries on the old table finish. A replaced managed table stays in the catalog as
    ``<name>_replaced_<stamp>``, because dropping it would delete its files.

    No table is renamed until all writes complete. If the process crashes mid-publish, the next run
    that writes one of the draft's tables detects this from the table names and completes the
    remaining renames first.
    """

    def __init__(self, spark: SparkSession, store: Catalog) -> None:
        super().__init__(spark, store)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {store.namespace}")
        self._builds = f"{store.folder(spark)}/{BUILDS_FOLDER}"
        self._folder = f"{self._builds}/{self.stamp}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        return self.save(name, writer)

    def save(self, name: str, writer: DataFrameWriter) -> DataFrame:
        """Write a replacement table using a writer configured by the caller."""
        with _publish_lock:
            self._finish_interrupted(name)
        draft_table = self._spare(name, "draft", self.stamp)
        writer.saveAsTable(draft_table, path=f"{self._folder}/{name}")
        written_df = self.spark.read.table(draft_table)
        self._schemas[name] = written_df.schema
        return written_df

    def _finish_interrupted(self, name: str) -> None:
        draft_tables = self.spark.sql(
            f"SHOW TABLES IN {self.store.namespace} LIKE '*_draft_*'"
        ).collect()
        stamps = {table.tableName.rpartition("_draft_")[2] for table in draft_tables}
        for stamp in sorted(stamps - {self.stamp}):
            file_system, pattern = hadoop_path(self.spark, f"{self._builds}/{stamp}/*")
            names = [
                entry.getPath().getName()
                for entry in file_system.globStatus(pattern) or []
            ]
            if name in names and self._has_begun(stamp, names):
                self._put_in_place(stamp, names, if_undone=lambda: None)

    def _has_begun(self, stamp: str, names: Sequence[str]) -> bool:
        """Return whether a build has renamed an existing table or published one of its own."""
        descriptions = self.store.descriptions(self.spark)
        return any(
            f"{name.lower()}_replaced_{stamp}" in descriptions
            or f"/{stamp}/{name}\n" in descriptions.get(name.lower(), "")
            for name in names
        )

    def _switch(self) -> None:
        self._put_in_place(self.stamp, list(self._schemas), if_undone=self._discard)

    def _put_in_place(
        self, stamp: str, names: Sequence[str], if_undone: Callable[[], None]
    ) -> None:
        """Rename a build's remaining draft tables to their final names."""
        catalog, renames = self.spark.catalog, []
        for name in names:
            draft_table = self._spare(name, "draft", stamp)
            target_table = self.store.location(name)
            if stamp == self.stamp or catalog.tableExists(draft_table):
                if catalog.tableExists(target_table):
                    renames.append((target_table, self._spare(name, "replaced", stamp)))
                renames.append((draft_table, target_table))
        self._rename_all(renames, if_undone)
        for table in (self._spare(name, "replaced", stamp) for name in names):
            if (
                catalog.tableExists(table)
                and catalog.getTable(table).tableType == "EXTERNAL"
            ):
                self.spark.sql(f"DROP TABLE {table}")

    def _rename(self, src: str, dst: str) -> None:
        unqualified_name = dst.removeprefix(f"{self.store.namespace}.")
        self.spark.sql(f"ALTER TABLE {src} RENAME TO {unqualified_name}")

    def _discard(self) -> None:
        for name in self._schemas:
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._spare(name, 'draft', self.stamp)}"
            )
        file_system, build_path = hadoop_path(self.spark, self._folder)
        file_system.delete(build_path, True)

    def _spare(self, name: str, role: str, stamp: str) -> str:
        return self.store.location(f"{name}_{role}_{stamp}")
