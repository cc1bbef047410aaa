"""Staging handles schema evolution consistently across batch reads, views and streams."""

import json
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import orc, parquet

from tallymill import Books, Catalog, Connection, Folder, Sources
from tallymill.plans.catalog import publish_staging_views
from tallymill.sources.staging import drop_deleted
from tests.support.checks import configured, get_physical_plan, collect_sorted

LINES_TABLE = "journal_entry_line"
SELECTED_COLUMNS = ("journal_entry_id", "journal_entry_line_memo", "quantity")

MINIMAL_ROWS = [{"journal_entry_id": "bare", "quantity": 2.0}]
FULL_ROWS = [
    {
        "note": "undeclared",
        "_deleted": False,
        "memo": "kept",
        "journal_entry_id": "live",
    },
    {
        "note": "undeclared",
        "_deleted": True,
        "memo": "gone",
        "journal_entry_id": "deleted",
    },
]
EXPECTED_STAGED_ROWS = [("bare", None, 2.0), ("live", "kept", None)]


class LandingFolder:
    """A landing directory that receives journal line files one at a time."""

    def __init__(self, spark, path: Path, file_format="parquet"):
        self.spark = spark
        self.path = path
        self.folder = Folder(str(path), file_format)

    def deliver(self, rows, schema=None):
        table_dir = Path(self.folder.location(LINES_TABLE))
        table_dir.mkdir(exist_ok=True)
        file = table_dir / f"part-{len(list(table_dir.iterdir()))}"
        if self.folder.format == "json":
            file.write_text("\n".join(map(json.dumps, rows)))
        else:
            writer = {"parquet": parquet, "orc": orc}[self.folder.format]
            writer.write_table(
                pa.Table.from_pylist(rows, schema and pa.schema(schema)), file
            )
        return self

    def books(self):
        return Books(self.spark, Sources([Connection(self.folder)]))

    def view(self):
        return publish_staging_views(
            self.books(), Catalog(f"v_{uuid4().hex}"), [LINES_TABLE]
        )[LINES_TABLE]

    def drained(self, stream_df):
        output = str(self.path / uuid4().hex)
        writer = drop_deleted(stream_df).writeStream.trigger(availableNow=True)
        writer.start(
            output, "parquet", checkpointLocation=f"{output}-progress"
        ).awaitTermination()
        return self.spark.read.parquet(output)

    def in_every_way(self):
        books = self.books()
        streamed_df = self.drained(books.arriving(LINES_TABLE, {}))
        return [books.staged(LINES_TABLE), self.spark.table(self.view()), streamed_df]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
@pytest.mark.parametrize(
    ("first", "second"), [(MINIMAL_ROWS, FULL_ROWS), (FULL_ROWS, MINIMAL_ROWS)]
)
def test_values_and_soft_deletes_are_read_regardless_of_file_order(
    spark, tmp_path, file_format, first, second
):
    landing = LandingFolder(spark, tmp_path, file_format).deliver(first).deliver(second)
    batch_df, *other_dfs = landing.in_every_way()
    assert collect_sorted(batch_df, *SELECTED_COLUMNS) == EXPECTED_STAGED_ROWS
    assert "note" not in batch_df.columns
    for staged_df in other_dfs:
        assert (staged_df.dtypes, collect_sorted(staged_df)) == (
            batch_df.dtypes,
            collect_sorted(batch_df),
        )


def test_new_column_is_visible_to_existing_stream_and_view(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path).deliver(MINIMAL_ROWS)
    view = landing.view()
    stream_df = landing.books().arriving(LINES_TABLE, {})
    assert spark.table(view).count() == 1
    landing.deliver(
        [{name.upper(): value for name, value in row.items()} for row in FULL_ROWS]
    )
    assert collect_sorted(spark.table(view), *SELECTED_COLUMNS) == EXPECTED_STAGED_ROWS
    assert (
        collect_sorted(landing.drained(stream_df), *SELECTED_COLUMNS)
        == EXPECTED_STAGED_ROWS
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_allows_numeric_widening_and_type_changes_in_undeclared_columns(
    spark, tmp_path, file_format
):
    narrow_schema = {"index": pa.int32(), "quantity": pa.int16(), "note": pa.string()}
    landing = LandingFolder(spark, tmp_path, file_format)
    landing.deliver([{"index": 1, "quantity": 2, "note": "text"}], narrow_schema)
    landing.deliver([{"index": 2**40, "quantity": 0.5, "note": True, "memo": "late"}])
    for staged_df in landing.in_every_way():
        actual = collect_sorted(
            staged_df, "journal_entry_line_index", "quantity", "journal_entry_line_memo"
        )
        assert actual == [(1, 2.0, None), (2**40, 0.5, "late")]


def test_new_column_is_cast_to_declared_type(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path).deliver(MINIMAL_ROWS)
    landing.deliver(
        [{"index": "7", "_deleted": "false"}, {"index": "8", "_deleted": "true"}]
    )
    for staged_df in landing.in_every_way():
        assert collect_sorted(staged_df, "journal_entry_line_index") == [(7,), (None,)]


def test_read_fails_on_incompatible_types_in_declared_column(spark, tmp_path):
    landing = (
        LandingFolder(spark, tmp_path).deliver([{"index": 1}]).deliver([{"index": "2"}])
    )
    with pytest.raises(Py4JJavaError, match="part-1"):
        landing.books().staged(LINES_TABLE).collect()


def test_view_supports_predicate_pushdown_and_column_pruning(spark, tmp_path):
    view = (
        LandingFolder(spark, tmp_path).deliver(MINIMAL_ROWS).deliver(FULL_ROWS).view()
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            spark.table(view).filter("journal_entry_id = 'live'").select("quantity")
        )
    assert "EqualTo(journal_entry_id,live)" in plan
    assert "memo" not in plan
