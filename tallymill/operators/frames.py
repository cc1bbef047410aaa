"""Helpers for common DataFrame operations."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from tallymill.functions.keys import quoted


def aggregate(df: DataFrame, keys: Iterable[str], /, **agg_exprs: str) -> DataFrame:
    """Group and aggregate using SQL strings. A key is a column name or ``expression AS name``."""
    grouped = df.groupBy(
        *(expr(quoted(key) if key.isidentifier() else key) for key in keys)
    )
    return grouped.agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double, the source type of monetary amounts."""
    decimal_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    return df.withColumns(
        {name: expr(f"double({quoted(name)})") for name in decimal_cols}
    )
