"""Write Parquet source tables from dictionaries."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from tallymill.sources.schemas import TABLES

SYNCED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def append_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as one Parquet file. Omitted columns with no default are null."""
    table = TABLES[table_name]
    schema = pa.schema(
        [
            *((field.name, to_arrow_type(field.type)) for field in table.fields),
            ("source_relation", pa.string()),
            ("_deleted", pa.bool_()),
            ("_synced", pa.timestamp("us", "UTC")),
        ]
    )
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"unknown column for {table_name}"
    rows_with_defaults = [
        {"source_relation": "main", "_synced": SYNCED_AT, **row} for row in rows
    ]
    table_path = data_dir / f"{table.stored_as or table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
    # Write to a dotfile, which Spark ignores, then rename so streams never read a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, schema), table_path / ".landing"
    )
    (table_path / ".landing").rename(part_path)
