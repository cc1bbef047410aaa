"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymill.functions.keys import quoted
from tallymill.llm.ragged import iter_bounded_slices

WHITE_SPACE = " \t\n\x0b\x0c\r"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, quoted to allow special characters."""
    return col(quoted(name))


def clean_text_col(name: str) -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def row_key(df: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a document join key that handles null ids and ids shared by different texts.

    The fields are nullable to match the stored schema. Otherwise, joining against stored keys
    would add a cast and reshuffle rows that are already partitioned by the key.
    """
    id_type = df.select(quoted_col(id_column)).schema[0].dataType
    key = struct(quoted_col(id_column), xxhash64(clean_text_col(text_column)))
    return key.cast(StructType().add("id", id_type).add("text", "long"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_name = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, struct_col)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply a vectorised function to a text column, once per row, in chunks of a few megabytes."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_bounded_slices(batch)])

    # Mark as nondeterministic, or Spark inlines the UDF into downstream filters and runs it twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()(text_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once so that lambdas in ``body`` do not recompute it per element."""
    return transform(array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    strides = array(*(lit(1 << bit) for bit in range(max_length.bit_length(), -1, -1)))
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
