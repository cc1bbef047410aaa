"""Key lookups on large tables using predicate pushdown and data skipping.

Tables are written sorted by key, in small Parquet pages. The reader checks the requested keys
against the min/max statistics of each file and page, and skips those that cannot match.
A single-key lookup then reads about one page per column, regardless of table size.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    expr,
    isnull,
    spark_partition_id,
)

from tallymill.functions.keys import quoted, text_literal
from tallymill.operators.joins import is_broadcastable, restrict, sift
from tallymill.operators.sizing import estimate_input_bytes
from tallymill.session import VALUES_PER_PUSHED_LIST, materialize

PUSHED_KEYS_SETTING = "spark.tallymill.maxPushedKeys"
_DEFAULT_MAX_PUSHED_KEYS = 10_000

_PAGE_ROWS = 500

# Pushing down individual keys only helps if the table has at least a few pages per key.
_MIN_BYTES_PER_KEY = 8_000


def sorted_writer(df: DataFrame, key: Sequence[str]) -> DataFrameWriter:
    """Return a Parquet writer that range-partitions and sorts by key. A hot key can span files."""
    sort_cols = [col(quoted(name)) for name in key]
    partitioned_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
    )
    parquet_options = {
        "parquet.page.row.count.limit": _PAGE_ROWS,
        # The dictionary is always read in full, even when data pages are skipped.
        "parquet.dictionary.page.size": 32 * 1024,
        f"parquet.enable.dictionary#{key[0]}": False,
    }
    return partitioned_df.sortWithinPartitions(*sort_cols).write.options(
        **parquet_options
    )


class KeySet:
    """The distinct keys of a DataFrame, materialized so their size is known. Null is a valid key.

    The first key column is used for page skipping and must be a string.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]) -> None:
        self._first = quoted(key[0])
        observation = Observation()
        keys_df = df.selectExpr(*map(quoted, key)).distinct()
        metrics = (
            approx_count_distinct(self._first).alias("values"),
            F.min(self._first).alias("least"),
            F.max(self._first).alias("greatest"),
            count_if(isnull(self._first)).alias("nulls"),
        )
        self.stored = materialize(keys_df.observe(observation, *metrics), "keys")
        self._seen = observation.get
        self._exact = True

    def roughly(self) -> KeySet:
        """Return an approximate copy for shuffle-free prefiltering ahead of an exact join.

        Its :meth:`pick` returns all rows for these keys, and possibly all rows for some others.
        """
        approx_keys = copy.copy(self)
        approx_keys._exact = False
        return approx_keys

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows matching these keys. Small key sets need no shuffle.

        Up to ``spark.tallymill.maxPushedKeys`` values are pushed down as IN lists. Above that, only
        their min/max range is pushed down. The result is the same either way.
        """
        key_col = col(self._first)
        is_sparse = self._seen["values"] * _MIN_BYTES_PER_KEY < estimate_input_bytes(df)
        predicate = self._by_name if is_sparse else None
        if predicate is None:
            predicate = key_col.between(self._seen["least"], self._seen["greatest"])
        if self._seen["nulls"]:
            predicate |= key_col.isNull()
        filter_by_keys = (
            restrict if self._exact or is_broadcastable(self.stored) else sift
        )
        return filter_by_keys(df.filter(predicate), self.stored)

    @cached_property
    def _by_name(self) -> Column | None:
        limit = int(
            self.stored.sparkSession.conf.get(
                PUSHED_KEYS_SETTING, str(_DEFAULT_MAX_PUSHED_KEYS)
            )
        )
        if not 1 < self._seen["values"] <= limit:
            return None
        values = self.stored.select(self._first).dropna().distinct().take(limit + 1)
        if len(values) > limit:
            return None
        literals = (text_literal(value) for (value,) in values)
        in_lists = (
            ", ".join(batch) for batch in batched(literals, VALUES_PER_PUSHED_LIST)
        )
        return expr(
            " OR ".join(f"{self._first} IN ({in_list})" for in_list in in_lists)
        )
