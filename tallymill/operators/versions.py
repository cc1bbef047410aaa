"""Deduplicate rows by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.keys import listed
from tallymill.operators.frames import union_by_name
from tallymill.operators.joins import (
    CANDIDATE_COLUMN,
    is_broadcastable,
    mark_duplicate_candidates,
)


def version_rank_sql(key_cols: Sequence[str], tiebreaker: str | None = None) -> str:
    """Return the SQL that ranks each key's versions, with the most recently synced ranked 1."""
    order_by = "synced_at DESC" + (f", {tiebreaker} DESC" if tiebreaker else "")
    return f"row_number() OVER (PARTITION BY {listed(key_cols)} ORDER BY {order_by})"


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], tiebreaker: str | None = None
) -> DataFrame:
    """Return the last synced row per key, even if it is a deletion. Null counts as one key value.

    Ties on sync time go to the highest ``tiebreaker``, if given, or are assumed to be duplicates.

    Spark runs this as a top-1 per key before and after the shuffle, so even a heavily duplicated
    key is shuffled only once per input partition.
    """
    rank_expr = f"{version_rank_sql(key_cols, tiebreaker)} AS _age"
    return df.selectExpr("*", rank_expr).filter("_age = 1").drop("_age")


def get_latest_stored_versions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`get_latest_versions`, for tables cheaper to rescan than to shuffle.

    Rows whose key is known to be unique skip the sort and shuffle.
    """
    if df.isStreaming or is_broadcastable(df):
        return get_latest_versions(df, key_cols)
    marked_df = mark_duplicate_candidates(df, key_cols)
    latest_df = get_latest_versions(marked_df.filter(CANDIDATE_COLUMN), key_cols)
    return union_by_name([latest_df, marked_df.filter(f"NOT {CANDIDATE_COLUMN}")]).drop(
        CANDIDATE_COLUMN
    )
