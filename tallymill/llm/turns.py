"""Shared helpers for the conversation operators: reading turns and handling data skew.

Nearly all conversations are small and need only one shuffle. The few that are too large for one
task are identified by an upfront count, and their turns are range-partitioned across tasks.
"""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from tallymill.functions.windows import WHOLE_PARTITION, nulls_last
from tallymill.llm.columns import quoted_col, clean_text_col
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ordered import with_running_total
from tallymill.session import materialize, materialize_and_count

# Null turn numbers sort first. Ties are broken by role, then text.
TURN_ORDER = ("has_turn", "turn", "role", "text")


def read_turns(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Select the ``conversation`` key and the ``TURN_ORDER`` columns. Null text becomes empty."""
    return conversations.select(
        conversation_key(conversations, id_column),
        quoted_col(turn_column).isNotNull().alias("has_turn"),
        quoted_col(turn_column).alias("turn"),
        clean_text_col(role_column).alias("role"),
        clean_text_col(text_column).alias("text"),
    )


def conversation_key(df: DataFrame, id_column: str) -> Column:
    """Build a null-safe join key by wrapping the ``id`` in a struct named ``conversation``."""
    id_type = df.select(quoted_col(id_column)).schema[0].dataType.simpleString()
    return (
        struct(quoted_col(id_column))
        .cast(f"struct<id: {id_type}>")
        .alias("conversation")
    )


def split_by_conversation_size(
    turns: DataFrame, size_expr: str, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into those of small conversations and those of oversized ones.

    A conversation is oversized if its sum of ``size_expr`` exceeds ``max_size``. The second
    DataFrame includes that sum as ``total``, and is ``None`` if no conversation is oversized.
    """
    totals = aggregate(turns, ["conversation"], total=f"sum({size_expr})").filter(
        f"total > {max_size}"
    )
    oversized, count = materialize_and_count(totals, "long-conversations", "true")
    if not count:
        return turns, None
    oversized = broadcast_if_small(oversized)
    return turns.join(oversized, "conversation", "left_anti"), turns.join(
        oversized, "conversation"
    )


def with_turn_positions(
    turns: DataFrame, order_by: Sequence[str] = TURN_ORDER, turns_per_task: int = 10_000
) -> DataFrame:
    """Add each turn's one-based ``position`` and its conversation's row count as ``total``."""
    small_df, oversized_df = split_by_conversation_size(turns, "1", turns_per_task)
    window_spec = f"PARTITION BY conversation ORDER BY {nulls_last(order_by)}"
    small_numbered = small_df.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window_spec})) AS position",
        f"count(*) OVER ({window_spec} {WHOLE_PARTITION}) AS total",
    )
    if oversized_df is None:
        return small_numbered
    oversized_numbered = with_running_total(
        with_row_ids(oversized_df),
        ["conversation"],
        [*order_by, "row"],
        "1",
        "position",
    )
    return small_numbered.unionByName(oversized_numbered.drop("row"))


def with_row_ids(turns: DataFrame) -> DataFrame:
    """Materialize turns with a unique ``row`` ID to distinguish duplicates."""
    return materialize(
        turns.withColumn("row", monotonically_increasing_id()), "long-turns"
    )


def sha256_concat_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: str,
    text_expr: str,
    separator: str,
) -> DataFrame:
    """Return the ``sha256`` of each key's non-null texts, concatenated in order with ``separator``.

    Texts are hashed incrementally, so a key's texts do not all need to fit in memory.
    """
    rows = df.select(
        struct(*key_columns).alias("key"), order_by, expr(text_expr).cast("binary")
    )
    rows = (
        rows.toDF("key", "place", "text")
        .repartition("key")
        .sortWithinPartitions("key", "place")
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashers, prefix = [], [], b""

        def flush_digests(count: int) -> pa.RecordBatch:
            digests = pa.array(
                [hasher.hexdigest() for hasher in hashers[:count]], pa.string()
            )
            output_batch = pa.record_batch(
                {"key": pa.array(keys[:count], key_type), "sha256": digests}
            )
            del keys[:count], hashers[:count]
            return output_batch

        for batch in batches:
            key_type = batch["key"].type
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                if not keys or key != keys[-1]:
                    keys.append(key)
                    hashers.append(hashlib.sha256())
                    prefix = b""
                if text is not None:
                    hashers[-1].update(prefix + text)
                    prefix = separator.encode()
            yield flush_digests(len(keys) - 1)
        if keys:
            yield flush_digests(1)

    output_schema = rows.select("key").schema.add("sha256", "string")
    return (
        rows.drop("place")
        .mapInArrow(hash_partition, output_schema)
        .select("key.*", "sha256")
    )
