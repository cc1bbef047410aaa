"""Assign documents to shards with a Maglev hashing lookup table (Eisenbud et al., 2016).

Shards fill the slots of a prime-sized table round-robin, each following its own preference order.
Slot counts differ by at most one between shards, and adding or removing a shard moves few
documents between the other shards.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
    pmod,
    regexp_count,
    row_number,
    to_json,
    xxhash64,
)

from tallymill.llm.columns import (
    NON_WHITESPACE_PATTERN,
    quoted_col,
    count_below,
    unique_column_name,
    clean_text_col,
)
from tallymill.llm.ragged import lengths_to_offsets, concat_ranges
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ordered import with_running_total
from tallymill.session import materialize

# Capped because the table is broadcast to every executor. This size is enough for 40,000 shards.
MAX_TABLE_SIZE = 4_194_301


def lookup_table(shards: Sequence[int], size: int, seed: int = 0) -> list[int]:
    """Build the slot-to-shard table, filling it round-robin in ascending shard order."""
    shards = sorted(set(shards))
    if not 0 < len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"need 1 <= shards <= table size <= {MAX_TABLE_SIZE}")
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be prime, so that strides reach all slots: {size}"
        )

    next_slots = [
        xxhash.xxh64_intdigest(f"start {shard}".encode(), seed) % size
        for shard in shards
    ]
    strides = [
        xxhash.xxh64_intdigest(f"stride {shard}".encode(), seed) % (size - 1) + 1
        for shard in shards
    ]
    slot_to_shard: dict[int, int] = {}
    for step in range(size):
        shard_index = step % len(shards)
        while next_slots[shard_index] in slot_to_shard:
            next_slots[shard_index] = (
                next_slots[shard_index] + strides[shard_index]
            ) % size
        slot_to_shard[next_slots[shard_index]] = shards[shard_index]
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int] = 64,
    key_column: str = "doc_id",
    table_size: int = 65_537,
    seed: int = 0,
) -> DataFrame:
    """Add a ``shard`` column by hashing each row's key into the lookup table, without a shuffle.

    ``shards`` is either a shard count or the active shard IDs. The table should have at least 100
    slots per shard. Rows with equal keys, including null keys, go to the same shard.
    """
    slot_to_shard = lookup_table(
        range(shards) if isinstance(shards, int) else shards, table_size, seed
    )
    slot_column = unique_column_name(docs, "slot")
    shard_column = unique_column_name(docs, "owner")
    lookup_df = docs.sparkSession.createDataFrame(
        pa.table(
            {
                slot_column: pa.array(range(table_size)),
                shard_column: pa.array(slot_to_shard, pa.int32()),
            }
        )
    )
    return (
        docs.withColumn(
            slot_column, pmod(xxhash64(lit(seed), quoted_col(key_column)), table_size)
        )
        .join(broadcast(lookup_df), slot_column)
        .withColumn("shard", col(shard_column))
        .drop(slot_column, shard_column)
    )


def assign_planned_shards(
    docs: DataFrame,
    planned_shard: Column,
    slot_key: Column,
    num_planned_shards: int,
    active_shards: Sequence[int] | None = None,
    table_size: int = 65_537,
    seed: int = 0,
) -> DataFrame:
    """Add a ``shard`` column by mapping a precomputed shard assignment onto the active shards.

    The integer ``slot_key`` selects one of the slots of the row's planned shard, and the row goes
    to whichever of the ``active_shards`` owns that slot. If the active and planned shards are the
    same, the assignment is unchanged. Adding or removing a shard moves few other rows off their
    planned shard. Rows with a null planned shard are distributed by ``slot_key`` alone.
    """
    planned_lookup = np.array(lookup_table(range(num_planned_shards), table_size, seed))
    active_lookup = (
        planned_lookup
        if active_shards is None
        else np.array(lookup_table(active_shards, table_size, seed))
    )
    slots_per_shard = table_size // num_planned_shards
    shard_offsets = lengths_to_offsets(np.bincount(planned_lookup))[:-1]
    slots = np.argsort(planned_lookup, kind="stable")[
        concat_ranges(shard_offsets, np.full(num_planned_shards, slots_per_shard))
    ]

    join_key = unique_column_name(docs, "claim")
    shard_column = unique_column_name(docs, "owner")
    table = pa.table(
        {
            join_key: np.arange(len(slots)),
            shard_column: active_lookup[slots].astype(np.int32),
        }
    )
    slot_index = coalesce(
        planned_shard * slots_per_shard + pmod(slot_key, slots_per_shard),
        pmod(slot_key, len(slots)),
    )
    return (
        docs.withColumn(join_key, slot_index)
        .join(broadcast(docs.sparkSession.createDataFrame(table)), join_key, "left")
        .withColumn("shard", col(shard_column))
        .drop(join_key, shard_column)
    )


def assign_balanced_shards(
    docs: DataFrame,
    shards: int = 64,
    hash_column: str = "lot",
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    table_size: int = 65_537,
    seed: int = 0,
) -> DataFrame:
    """Add a seeded row hash and a ``shard`` column, reassigning rows that overflow their shard.

    Every shard has an equal quota of each source's words. Only rows over the quota are moved to
    shards with spare capacity, so a shard deviates from a quota by at most one document's length.
    The larger the source, the smaller the fraction that moves. Duplicate rows get different hashes.
    Null is treated as a separate source, and rows with no words are never moved.
    """

    def assign_initial_shards(df: DataFrame, key_column: str) -> DataFrame:
        duplicate_index = row_number().over(
            Window.partitionBy(quoted_col(key_column)).orderBy(quoted_col(key_column))
        )
        salted = df.withColumn(
            key_column, xxhash64(quoted_col(key_column), duplicate_index)
        )
        return assign_shards(salted, shards, key_column, table_size, seed)

    text = clean_text_col(text_column)
    source = to_json(array(quoted_col(source_column).cast("string")))
    content_hash = xxhash64(lit(seed), source, quoted_col(id_column), text)
    word_count = regexp_count(text, lit(NON_WHITESPACE_PATTERN)).cast("long")
    sizes = docs.select(
        source.alias("source"), content_hash.alias("lot"), word_count.alias("size")
    )
    reassignments = _reassign_overflow(
        materialize(assign_initial_shards(sizes, "lot"), "shard-loads"), shards
    )

    assigned = assign_initial_shards(
        docs.withColumn(hash_column, content_hash), hash_column
    )
    join_key = unique_column_name(assigned, "moved")
    new_shard_column = unique_column_name(assigned, "refuge")
    reassignments = broadcast_if_small(
        materialize(reassignments, "shard-moves").toDF(join_key, new_shard_column)
    )
    return (
        assigned.join(reassignments, quoted_col(hash_column) == col(join_key), "left")
        .withColumn("shard", coalesce(new_shard_column, "shard"))
        .drop(join_key, new_shard_column)
    )


def _reassign_overflow(sizes: DataFrame, shards: int) -> DataFrame:
    """Return the row hash (``lot``) and new ``shard`` of each row that exceeds its shard's quota.

    For each source, the cumulative word count of the overflow rows is matched against the shards'
    cumulative spare capacity, and each row goes to the shard whose range contains its midpoint.
    The starting shard varies by source so that small sources are spread across shards.
    """
    group_keys = ["source", "shard"]
    quotas = (
        aggregate(sizes, ["source"], words="sum(size)")
        .selectExpr("*", f"explode(sequence(0, {shards - 1})) AS shard")
        .selectExpr(*group_keys, f"(words + shard) DIV {shards} AS quota")
    )
    running_totals = with_running_total(
        sizes, group_keys, ["lot"], "size", "through"
    ).join(quotas, group_keys)
    used_capacity = aggregate(
        running_totals.filter("through <= quota"), group_keys, kept="sum(size)"
    )
    overflow = running_totals.filter("through > quota AND size > 0").select(
        "source", "lot", "size"
    )

    start_shard = f"pmod(xxhash64(source), {shards})"
    over_clause = (
        f"OVER (PARTITION BY source ORDER BY pmod(shard - {start_shard}, {shards}))"
    )
    cumulative_capacity = quotas.join(used_capacity, group_keys, "left").selectExpr(
        "source", f"sum(quota - coalesce(kept, 0)) {over_clause} AS room"
    )
    capacity_bounds = aggregate(
        cumulative_capacity, ["source"], rooms="sort_array(collect_list(room))"
    )
    shard_offset = count_below(
        col("rooms"), expr("through - size + size DIV 2 + 1"), shards
    )
    reassigned = (
        with_running_total(overflow, ["source"], ["lot"], "size", "through")
        .join(capacity_bounds, "source")
        .withColumn("turn", shard_offset)
    )
    return aggregate(
        reassigned, ["lot"], shard=f"int(min(({start_shard} + turn) % {shards}))"
    )


def rebalance_by_shard(assigned: DataFrame) -> DataFrame:
    """Repartition rows by ``shard``. Spark splits any shard that is too large for one task."""
    return assigned.hint("rebalance", "shard")


def write_shards(assigned: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` and return each shard's row and file counts.

    ``output_dir`` must not already exist.
    """
    rebalance_by_shard(assigned).write.partitionBy("shard").parquet(output_dir)
    written = assigned.sparkSession.read.schema(assigned.schema).parquet(output_dir)
    return (
        written.select("shard", input_file_name().alias("file"))
        .groupBy("shard")
        .agg(count("*").alias("n_rows"), count_distinct("file").alias("n_files"))
    )
