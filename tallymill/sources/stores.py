"""Table stores backed by a folder of files or a schema in the Spark catalog."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallymill.functions.keys import quoted
from tallymill.session import hadoop_path, parquet_codec, scratch_path
from tallymill.sources import delimited, drafts, headed
from tallymill.sources.evolution import has_missing_columns, build_read_schema
from tallymill.sources.landed import FileSelection

log = logging.getLogger(__name__)

# RFC 4180 CSV in UTF-8. Preserve leading/trailing whitespace and line breaks in memos, and fail
# on malformed rows or mismatched headers instead of producing nulls.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "timeZone": "UTC",
}

# JSON Lines. Each record includes every column, even if it is null.
JSON_OPTIONS = {"ignoreNullFields": "false", "mode": "FAILFAST", "timeZone": "UTC"}

_TEXT_OPTIONS = {"csv": CSV_OPTIONS, "json": JSON_OPTIONS}

# A non-splittable text file is read by a single task, so cap the number of rows per file.
ROWS_PER_UNSPLIT_FILE = 100_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Text formats would otherwise truncate timestamps to milliseconds.
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Folder:
    """Tables stored under a base path, each as a single file or a folder of files.

    Attributes:
        path: Any location that Spark can read.
        format: ``parquet``, ``orc``, ``json`` or ``csv``.
        suffix: Suffix appended to each table name. Defaults to ``.<format>``.
        multiline: Whether CSV values may contain line breaks. If not, Spark splits files natively.
        mixed_headers: Whether a table's CSV files may have different columns. If not, a header
            mismatch fails the read.
        compression: Compression codec for writes. Not required for reads.
    """

    path: str
    format: str = "parquet"
    suffix: str | None = None
    multiline: bool = True
    mixed_headers: bool = False
    compression: str | None = None

    def location(self, name: str) -> str:
        suffix = f".{self.format}" if self.suffix is None else self.suffix
        return f"{self.path.rstrip('/')}/{name}{suffix}"

    def stored_schema(
        self, spark: SparkSession, name: str, declared_schema: StructType
    ) -> StructType:
        """Return the read schema for files that may differ from the declared schema and each other.

        Parquet and ORC files carry their own types. If one file is missing a column, all footers
        are checked for it. Text formats carry no types, and schema inference is skipped to
        preserve leading zeros in codes.
        """
        if self.format == "json":
            return declared_schema
        file_schema = self.read(spark, name).schema
        if self.format != "csv":
            if has_missing_columns(file_schema, declared_schema):
                file_schema = self._merged_schema(spark, name) or file_schema
            return build_read_schema(file_schema, declared_schema, self.format)
        declared_types = {
            field.name.lower(): field.dataType for field in declared_schema
        }
        return StructType(
            [
                StructField(f.name, declared_types.get(f.name.lower(), f.dataType))
                for f in file_schema
            ]
        )

    def read(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        return spark.read.load(
            self.location(name), self.format, schema, **self._options
        )

    def scan(
        self,
        spark: SparkSession,
        name: str,
        declared_schema: StructType,
        files: FileSelection,
    ) -> DataFrame:
        """Read the selected files' declared columns as stored, scaling tasks with input size."""

        def read_natively() -> DataFrame:
            return files.pick(
                self.read(spark, name, self.stored_schema(spark, name, declared_schema))
            )

        if not self._needs_cutting(spark, name, files):
            return read_natively()
        df = delimited.read_csv_in_splits(
            spark, self.location(name), declared_schema, self._options, files
        )
        if df is not None:
            return df
        if self.mixed_headers:
            raise ValueError(
                f"{self.location(name)} must keep to RFC 4180 if its headers differ"
            )
        log.warning(
            "%s has stray quotes, so one task parses each file", self.location(name)
        )
        return read_natively().repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    @property
    def may_need_cutting(self) -> bool:
        """Whether Spark's native reader would read a large file in one task or reject a header."""
        return self.format == "csv" and (self.multiline or self.mixed_headers)

    def files(self, spark: SparkSession, name: str) -> DataFrame:
        """Return one row per table file with its ``_metadata``, without opening the files."""
        return spark.read.load(self.location(name), "binaryFile")

    def arriving_files(
        self, spark: SparkSession, name: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Return the rows of :meth:`files` as a streaming DataFrame."""
        reader = spark.readStream.options(**options, recursiveFileLookup="true")
        return reader.load(self._pattern(name), "binaryFile", _BINARY_FILE_SCHEMA)

    def stream(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        options: Mapping[str, str],
    ) -> DataFrame:
        reader = spark.readStream.options(**self._options, **options)
        return reader.load(self._pattern(name), self.format, schema)

    def relation(
        self,
        spark: SparkSession,
        name: str,
        declared_schema: StructType,
        external_table: str,
    ) -> str:
        """Return a SQL relation exposing all columns of a table's files to any session.

        Text files and files with conflicting column types require an external table.
        """
        schema = self.stored_schema(spark, name, declared_schema)
        file_system, path = hadoop_path(spark, self.location(name))
        location = file_system.makeQualified(path).toString()
        if self.format not in _TEXT_OPTIONS and self._merged_schema(spark, name):
            return f"{self.format}.{quoted(location)} WITH ('mergeSchema' = 'true')"
        catalog = spark.catalog
        if (
            catalog.tableExists(external_table)
            and catalog.getTable(external_table).tableType == "EXTERNAL"
        ):
            spark.sql(f"DROP TABLE {external_table}")
        if self.format == "csv" and self.mixed_headers:
            partition_columns = delimited.get_partition_columns(
                spark, location, declared_schema
            )
            options = self._options | headed.CELL_OPTIONS
            catalog.createTable(
                external_table,
                location,
                "csv",
                headed.build_cell_schema(partition_columns),
                **options,
            )
            return headed.build_header_mapping_sql(
                external_table, declared_schema, partition_columns, CSV_OPTIONS
            )
        catalog.createTable(
            external_table, location, self.format, schema, **self._options
        )
        return external_table

    def draft(self, spark: SparkSession) -> drafts.FolderDraft:
        """Start a staged write that replaces multiple tables together."""
        return drafts.FolderDraft(spark, self)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the written data. On failure, the old table is kept."""
        with self.draft(df.sparkSession) as draft:
            draft.write(name, df, partition_by)
        return draft.published[name]

    def create(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table that does not exist yet."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer = writer.options(**self._options, timestampFormat=MICROSECOND_FORMAT)
        if codec := self._codec(df.sparkSession):
            writer = writer.option("compression", codec)
        if self.may_need_cutting or (codec and self.format in _TEXT_OPTIONS):
            configured_limit = int(
                df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
            )
            writer = writer.option(
                "maxRecordsPerFile", configured_limit or ROWS_PER_UNSPLIT_FILE
            )
        writer.save(
            self.location(name), self.format, partitionBy=list(partition_by) or None
        )

    def replaced_builds(self, spark: SparkSession) -> list[Folder]:
        """Return the builds replaced by each write, oldest first, for comparison or rollback."""
        pattern = f"{self.path.rstrip('/')}/{drafts.REPLACED_FOLDER}/*/*"
        builds = {
            table_path.rpartition("/")[0] for table_path in _glob_paths(spark, pattern)
        }
        return [replace(self, path=build) for build in sorted(builds)]

    def obsolete_folders(self, spark: SparkSession) -> list[str]:
        """List replaced builds and abandoned drafts, safe to delete once reads and writes stop."""
        folders = [build.path for build in self.replaced_builds(spark)]
        for draft in _glob_paths(
            spark, f"{self.path.rstrip('/')}/{drafts.DRAFT_PREFIX}*"
        ):
            contents = _glob_paths(spark, f"{draft}/*")
            if (
                f"{draft}/{drafts.COMPLETE_MARKER}" not in contents
                or len(contents) == 1
            ):
                folders.append(draft)
        return folders

    def _codec(self, spark: SparkSession) -> str | None:
        if self.compression or self.format != "parquet":
            return self.compression
        return parquet_codec(spark)

    def _pattern(self, name: str) -> str:
        """Return a brace glob that also matches a single file, as streams need a folder or glob."""
        return self.location("{" + name + "}")

    def _needs_cutting(
        self, spark: SparkSession, name: str, files: FileSelection
    ) -> bool:
        if not self.may_need_cutting:
            return False
        return self.mixed_headers or delimited.has_oversized_file(
            files.pick(self.files(spark, name))
        )

    def _merged_schema(self, spark: SparkSession, name: str) -> StructType | None:
        """Return the merged schema of all files, or None if their column types conflict."""
        try:
            return spark.read.load(
                self.location(name), self.format, mergeSchema=True
            ).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            return None

    @property
    def _options(self) -> dict[str, str]:
        multiline_option = (
            {"multiLine": str(self.multiline).lower()} if self.format == "csv" else {}
        )
        return _TEXT_OPTIONS.get(self.format, {}) | multiline_option


@dataclass(frozen=True)
class Catalog:
    """Tables registered in one schema of Spark's catalog, given as ``[catalog.]schema``."""

    namespace: str

    def location(self, name: str) -> str:
        return f"{self.namespace}.{quoted(name)}"

    def stored_schema(
        self, spark: SparkSession, name: str, declared_schema: StructType
    ) -> StructType:
        return self.read(spark, name).schema

    def read(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        return spark.read.table(self.location(name))

    def scan(
        self,
        spark: SparkSession,
        name: str,
        declared_schema: StructType,
        files: FileSelection,
    ) -> DataFrame:
        return files.pick(self.read(spark, name))

    def files(self, spark: SparkSession, name: str) -> DataFrame:
        """Refresh the table and return rows with the ``_metadata`` of its current files."""
        spark.catalog.refreshTable(self.location(name))
        return self.read(spark, name)

    def stream(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        options: Mapping[str, str],
    ) -> DataFrame:
        return spark.readStream.options(**options).table(self.location(name))

    def relation(
        self,
        spark: SparkSession,
        name: str,
        declared_schema: StructType,
        external_table: str,
    ) -> str:
        return self.location(name)

    def folder(self, spark: SparkSession) -> str:
        """Return the schema's storage location."""
        location_uri = spark.catalog.getDatabase(self.namespace).locationUri
        default_location = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/{self.namespace}"
        )
        return (unquote(location_uri) if location_uri else default_location).rstrip("/")

    def draft(self, spark: SparkSession) -> drafts.CatalogDraft:
        """Start a staged write that replaces multiple tables together."""
        return drafts.CatalogDraft(spark, self)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the written data. On failure, the old table is kept."""
        with self.draft(df.sparkSession) as draft:
            draft.write(name, df, partition_by)
        return draft.published[name]

    def write_buckets(
        self, name: str, df: DataFrame, key: Sequence[str], num_buckets: int
    ) -> DataFrame:
        """Overwrite a table, bucketing it by ``key`` with one sorted file per bucket."""
        writer = (
            df.repartition(num_buckets, *key)
            .write.bucketBy(num_buckets, *key)
            .sortBy(*key)
        )
        with self.draft(df.sparkSession) as draft:
            draft.save(name, writer)
        return draft.published[name]

    def descriptions(self, spark: SparkSession) -> dict[str, str]:
        """Return each table's catalog metadata as text, with one line ending in its location.

        Temporary views are excluded: Spark lists them in every schema, and they may share a
        table's name.
        """
        tables = spark.sql(
            f"SHOW TABLE EXTENDED IN {self.namespace} LIKE '*'"
        ).collect()
        persistent_tables = (table for table in tables if not table.isTemporary)
        return {
            table.tableName: f"{table.information}\n" for table in persistent_tables
        }

    def obsolete_folders(self, spark: SparkSession) -> list[str]:
        """List folders of replaced tables and abandoned drafts, safe to delete once unused."""
        catalog_info = "".join(self.descriptions(spark).values())
        table_paths = _glob_paths(
            spark, f"{self.folder(spark)}/{drafts.BUILDS_FOLDER}/*/*"
        )
        return [
            path
            for path in table_paths
            if f"{'/'.join(path.split('/')[-2:])}\n" not in catalog_info
        ]


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


Store = Folder | Catalog
Target = Store | str | os.PathLike | None


def as_store(store_or_path: Store | str | os.PathLike) -> Store:
    """Return a store, treating a plain path as a folder of Parquet tables."""
    return (
        store_or_path
        if isinstance(store_or_path, Store)
        else Folder(os.fspath(store_or_path))
    )


def resolve_target_store(spark: SparkSession, target: Target) -> Store:
    """Return a job's output store, defaulting to an application-scoped temporary folder."""
    return as_store(scratch_path(spark, "tables") if target is None else target)
