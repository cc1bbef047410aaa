"""Read source tables from each connection, conform them to the declared schemas and union them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from tallymill.functions.keys import listed, quoted, text_literal
from tallymill.operators.frames import union_by_name
from tallymill.sources.landed import ALL_FILES, FileSelection, identify_files
from tallymill.sources.schemas import BOOLEAN, TEXT, TIMESTAMP, INTEGER, Table
from tallymill.sources.stores import Catalog, Store, as_store

_FILE_SCHEMA = StructType(
    [StructField("landed_file", INTEGER), StructField("landed_at", TIMESTAMP)]
)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema``, cast to their declared types.

    Names match case-insensitively. Missing columns become typed nulls and extra ones are dropped.
    """
    return df.selectExpr(*_build_cast_exprs(df.columns, schema))


def _build_cast_exprs(columns: Sequence[str], schema: StructType) -> list[str]:
    source_columns = {name.lower(): quoted(name) for name in columns}
    return [
        f"CAST({source_columns.get(column.name.lower(), 'NULL')} AS {column.dataType.simpleString()})"
        f" AS {quoted(column.name)}"
        for column in schema
    ]


@dataclass(frozen=True)
class Connection:
    """A single replica of an accounting system.

    A table's files may have different schemas. Columns missing from a file are read as null.

    Attributes:
        store: The location of the replicated tables.
        name: Added to each row as ``source_relation``. With multiple connections, a catalog store
            defaults to its schema name. An existing value is kept as ``<name>.<value>``.
        identifiers: Physical name overrides for tables not stored under their default name.
        without: Tables that this connection does not replicate. They are read as empty.
        deleted_column: The soft-delete flag added by the replication service.
        synced_column: The ingestion timestamp added by the replication service.
        exact_types: The files are known to have the declared types, so none has to be opened
            during query planning.
        stamped: Every row already has its ``source_relation``. The column is then left untouched
            to preserve any bucketing on it.
    """

    store: Store | str
    name: str | None = None
    identifiers: Mapping[str, str] = field(default_factory=dict)
    without: Sequence[str] = ()
    deleted_column: str = "_deleted"
    synced_column: str = "_synced"
    exact_types: bool = False
    stamped: bool = False

    def read(
        self,
        spark: SparkSession,
        table: Table,
        stream_options: Mapping[str, str] | None = None,
        files: FileSelection = ALL_FILES,
    ) -> DataFrame:
        """Read a table's declared columns, then ``source_relation``, ``_deleted`` and ``_synced``.

        If ``stream_options`` is given, even if empty, the table is read as a stream. Otherwise
        ``files`` can restrict the read to a subset of :meth:`files`.
        """
        declared_schema = self._declared_schema(table)
        if table.name in self.without:
            df = spark.range(0).select()
        elif stream_options is None and not self.exact_types:
            df = as_store(self.store).scan(
                spark, self._stored_name(table), declared_schema, files
            )
        else:
            df = files.pick(self._open(spark, table, declared_schema, stream_options))
        if df.schema != declared_schema:
            df = conform_schema(df, declared_schema)
        metadata_columns = {
            self.deleted_column: "_deleted",
            self.synced_column: "_synced",
        }
        renames = {old: new for old, new in metadata_columns.items() if old != new}
        return df.withColumnsRenamed(renames) if renames else df

    def files(self, spark: SparkSession, table: Table) -> DataFrame:
        """List each file's ``landed_at`` time and ``landed_file`` id, which changes on rewrite."""
        if table.name in self.without:
            return conform_schema(spark.range(0), _FILE_SCHEMA)
        files_df = identify_files(
            as_store(self.store).files(spark, self._stored_name(table))
        )
        return files_df.distinct() if isinstance(self.store, Catalog) else files_df

    def arriving_files(
        self, spark: SparkSession, table: Table, options: Mapping[str, str]
    ) -> DataFrame:
        """Return the rows of :meth:`files` as a stream. Requires a directory-based store."""
        store = as_store(self.store)
        return identify_files(
            store.arriving_files(spark, self._stored_name(table), options)
        )

    def statement(
        self, spark: SparkSession, table: Table, source_expr: str, external_table: str
    ) -> str:
        """Build the SQL equivalent of :meth:`read`, using ``source_expr`` for ``source_relation``.

        Files that SQL cannot query directly are registered under the name ``external_table``.
        Each column is first defined as a null alias. Stored columns take precedence over aliases,
        so the query picks up a new column as soon as any file has it, without being regenerated.
        """
        declared_schema = self._declared_schema(table)
        relation = "range(0)"
        if table.name not in self.without:
            store = as_store(self.store)
            name = self._stored_name(table)
            relation = store.relation(spark, name, declared_schema, external_table)
        null_aliases = ", ".join(
            f"NULL AS {quoted(name)}" for name in declared_schema.names
        )
        cast_exprs = ", ".join(
            _build_cast_exprs(declared_schema.names, declared_schema)
        )
        return f"""SELECT {listed(column.name for column in table.fields)},
                {"source_relation" if self.stamped else source_expr} AS source_relation,
                {quoted(self.deleted_column)} AS _deleted, {quoted(self.synced_column)} AS _synced
            FROM (SELECT _row.*
                FROM (SELECT {null_aliases}, struct({cast_exprs}) AS _row FROM {relation}))"""

    def _stored_name(self, table: Table) -> str:
        return self.identifiers.get(table.name, table.stored_as or table.name)

    def _open(
        self,
        spark: SparkSession,
        table: Table,
        declared_schema: StructType,
        stream_options: Mapping[str, str] | None,
    ) -> DataFrame:
        store = as_store(self.store)
        name = self._stored_name(table)
        schema = (
            declared_schema
            if self.exact_types
            else store.stored_schema(spark, name, declared_schema)
        )
        if stream_options is None:
            return store.read(spark, name, schema)
        return store.stream(spark, name, schema, stream_options)

    def _declared_schema(self, table: Table) -> StructType:
        return StructType(
            [
                *(StructField(column.name, column.type) for column in table.fields),
                StructField("source_relation", TEXT),
                StructField(self.deleted_column, BOOLEAN),
                StructField(self.synced_column, TIMESTAMP),
            ]
        )


@dataclass(frozen=True)
class Sources:
    """The connections to report on together. Ids are scoped per connection, so they may overlap.

    Attributes:
        connections: One or more connections. Multiple connections must have distinct names.
        keep_name_case: Preserve the case of connection names instead of lowercasing them.
    """

    connections: Sequence[Connection]
    keep_name_case: bool = False

    def __post_init__(self) -> None:
        source_names = [self._origin(connection) for connection in self.connections]
        if not source_names:
            raise ValueError("at least one connection is needed")
        if len(source_names) > 1 and (
            None in source_names or len(set(source_names)) < len(source_names)
        ):
            raise ValueError(
                f"several connections need distinct names, not {source_names}"
            )

    def read(
        self,
        spark: SparkSession,
        table: Table,
        stream_options: Mapping[str, str] | None = None,
        files: FileSelection = ALL_FILES,
    ) -> DataFrame:
        """Read a table from every connection and union the results.

        Each input is conformed to the schema before the union, where implicit type coercion could
        otherwise turn the code ``0001`` into the number 1.
        """
        dfs = []
        for connection in self.replicating(table) or self.connections:
            df = connection.read(spark, table, stream_options, files)
            if not connection.stamped:
                df = df.withColumn(
                    "source_relation",
                    expr(_source_relation_expr(self._origin(connection))),
                )
            dfs.append(df)
        return union_by_name(dfs)

    def replicating(self, table: Table) -> list[Connection]:
        """Return the connections that replicate a table."""
        return [conn for conn in self.connections if table.name not in conn.without]

    def statement(
        self, spark: SparkSession, table: Table, helper_catalog: Catalog
    ) -> str:
        """Build the SQL equivalent of :meth:`read`.

        Any external tables it needs are registered in ``helper_catalog``.
        """
        queries = []
        for index, connection in enumerate(self.connections, start=1):
            external_table = helper_catalog.location(f"files_{index}_{table.name}")
            source_expr = _source_relation_expr(self._origin(connection))
            queries.append(
                connection.statement(spark, table, source_expr, external_table)
            )
        return "\nUNION ALL\n".join(queries)

    def _origin(self, connection: Connection) -> str | None:
        name = connection.name
        if (
            name is None
            and len(self.connections) > 1
            and isinstance(connection.store, Catalog)
        ):
            name = connection.store.namespace
        return name if name is None or self.keep_name_case else name.lower()


def _source_relation_expr(name: str | None) -> str:
    """Build the SQL expression for a connection's ``source_relation``, which is never null."""
    if name is None:
        return "coalesce(source_relation, '')"
    return f"concat_ws('.', {text_literal(name)}, nullif(source_relation, ''))"
