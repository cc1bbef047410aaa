"""Join helpers for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, lit

from tallymill.functions.keys import is_hash_safe_type, quoted, value_hash
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.sizing import MEGABYTE, estimate_input_bytes

BROADCAST_SETTING = "spark.tallymill.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * MEGABYTE

# Flag column that is false for rows ruled out by a Bloom filter.
CANDIDATE_COLUMN = "_candidate"

# Each hash sets three bits in one 64-bit word of the filter. Each word is broadcast with its index.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)
_BLOOM_WORD_BYTES = 16


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the on-disk size of a DataFrame's inputs is within the broadcast limit."""
    return estimate_input_bytes(df) <= _broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged."""
    return broadcast(df) if is_broadcastable(df) else df


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join master data to rows within each connection, broadcasting it if it is small enough.

    Spark estimates a join's size as the product of its inputs, so without a hint it would shuffle
    the entire ledger to join a few kilobytes of pre-joined master data.
    """
    join_cols = [*keys, "source_relation"]
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), join_cols, how)
    return join_aggregated(rows, lookup_df, join_cols, how)


def join_aggregated(
    rows: DataFrame,
    aggregated_df: DataFrame,
    join_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame already aggregated by the join key."""
    return rows.join(
        prepare_for_skew_join(aggregated_df, join_cols[0]), list(join_cols), how
    )


def prepare_for_skew_join(aggregated_df: DataFrame, key_col: str) -> DataFrame:
    """Enable skew join optimization for a DataFrame joined on its grouping key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A
    DataFrame already grouped by the key would skip its shuffle, leaving the hot key in a single
    task. Recomputing one key column, without changing its value, forces the shuffle.
    """
    return aggregated_df.withColumn(key_col, greatest(quoted(key_col), quoted(key_col)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def restrict(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a null-safe semi join to ``keys``. Small key sets are broadcast to avoid a shuffle.

    Large key sets use a Bloom filter, so little more than the matching rows is shuffled.
    """
    return join_null_safe(
        sift(rows, keys), broadcast_if_small(keys), keys.columns, "left_semi"
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a null-safe anti join to materialized keys, shuffling only rows that may match."""
    if not _should_use_bloom_filter(rows, keys):
        return join_null_safe(rows, broadcast_if_small(keys), keys.columns, "left_anti")
    marked_df = _mark_key_candidates(rows, keys)
    unmatched_df = join_null_safe(
        marked_df.filter(CANDIDATE_COLUMN), keys, keys.columns, "left_anti"
    )
    return union_by_name(
        [unmatched_df, marked_df.filter(f"NOT {CANDIDATE_COLUMN}")]
    ).drop(CANDIDATE_COLUMN)


def join_sparse(
    rows: DataFrame, lookup_df: DataFrame, join_cols: Sequence[str]
) -> DataFrame:
    """Apply a null-safe left join, shuffling only rows that may match."""
    keys = lookup_df.selectExpr(*map(quoted, join_cols))
    if not _should_use_bloom_filter(rows, keys):
        return join_null_safe(rows, broadcast_if_small(lookup_df), join_cols, "left")
    marked_df = _mark_key_candidates(rows, keys)
    joined_df = join_null_safe(
        marked_df.filter(CANDIDATE_COLUMN), lookup_df, join_cols, "left"
    )
    return union_by_name([joined_df, marked_df.filter(f"NOT {CANDIDATE_COLUMN}")]).drop(
        CANDIDATE_COLUMN
    )


def sift(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most non-matching rows with a Bloom filter when ``keys`` is too large to broadcast."""
    if not _should_use_bloom_filter(rows, keys):
        return rows
    return (
        _mark_key_candidates(rows, keys).filter(CANDIDATE_COLUMN).drop(CANDIDATE_COLUMN)
    )


def mark_duplicate_candidates(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``CANDIDATE_COLUMN``, which is false only for rows whose key is definitely unique.

    Only hashes are shuffled. Small tables skip that pass and have every row marked as a candidate.
    """
    if is_broadcastable(rows) or not can_hash(rows, key_cols):
        return _mark_all_candidates(rows)
    duplicate_hashes_df = aggregate(
        rows, [bloom_hash_sql(key_cols)], _copies="count(*)"
    ).filter("_copies > 1")
    return mark_candidates(rows, key_cols, duplicate_hashes_df)


def bloom_hash_sql(columns: Sequence[str]) -> str:
    """Return the SQL that hashes ``columns`` into the ``_hash`` used by :func:`mark_candidates`."""
    return f"{value_hash(map(quoted, columns))} AS _hash"


def mark_candidates(
    rows: DataFrame, columns: Sequence[str], hashes_df: DataFrame
) -> DataFrame:
    """Add ``CANDIDATE_COLUMN``, which is true if the hash of ``columns`` may be in ``hashes_df``.

    The hashes are aggregated into a Bloom filter capped at the broadcast limit, so the rows need no
    shuffle. More hashes only raise the false positive rate, and callers must follow up with an
    exact check. Rows with equal values always get the same flag.
    """
    num_words = _broadcast_limit(rows) // _BLOOM_WORD_BYTES
    if num_words < 1:
        return _mark_all_candidates(rows)
    word_index_expr = f"pmod(shiftright(_hash, 18), {num_words}) AS _word"
    bloom_df = aggregate(
        hashes_df, [word_index_expr], _bits=f"bit_or({_BLOOM_MASK_SQL})"
    )
    return (
        rows.selectExpr("*", bloom_hash_sql(columns))
        .selectExpr("*", word_index_expr)
        .join(broadcast(bloom_df), "_word", "left")
        .withColumn(
            CANDIDATE_COLUMN, expr(f"(({_BLOOM_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
        )
        .drop("_hash", "_word", "_bits")
    )


def can_hash(rows: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether all the given columns can safely be compared by hash."""
    fields = rows.selectExpr(*map(quoted, columns)).schema
    return all(is_hash_safe_type(field.dataType) for field in fields)


def _should_use_bloom_filter(rows: DataFrame, keys: DataFrame) -> bool:
    """Return whether to prefilter. Types must match, since a value's hash depends on its type."""
    if (
        is_broadcastable(keys)
        or is_broadcastable(rows)
        or not can_hash(keys, keys.columns)
    ):
        return False
    return rows.selectExpr(*map(quoted, keys.columns)).dtypes == keys.dtypes


def _mark_key_candidates(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return mark_candidates(
        rows, keys.columns, keys.selectExpr(bloom_hash_sql(keys.columns))
    )


def _mark_all_candidates(rows: DataFrame) -> DataFrame:
    return rows.withColumn(CANDIDATE_COLUMN, lit(True))
