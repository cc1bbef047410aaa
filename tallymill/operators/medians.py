"""Exact medians of groups that do not fit in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.keys import listed
from tallymill.functions.windows import WHOLE_PARTITION
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import broadcast_if_small, join_null_safe
from tallymill.operators.ordered import with_running_total
from tallymill.session import materialize

# Log-scale buckets grow by about 1.6% each, so roughly 2,300 cover all monetary amounts.
_BUCKETS_PER_LOG_UNIT = 64

# The cumulative count reaches the lower median rank, and the previous one is below the upper rank.
_CONTAINS_MEDIAN_SQL = (
    "_through >= (row_count + 1) DIV 2 AND _through - _rows < row_count DIV 2 + 1"
)


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_expr: str
) -> DataFrame:
    """Return each group's ``row_count`` and the ``median`` of a non-negative decimal expression.

    The built-in percentile collects a group's distinct values in one task, as doubles. This uses a
    histogram to find the bucket containing the median, then ranks only that bucket's values,
    distributed across tasks. The input is read twice.
    """
    bucketed_df = df.selectExpr(*group_cols, f"{value_expr} AS _size").selectExpr(
        "*", f"floor(log1p(_size) * {_BUCKETS_PER_LOG_UNIT}) AS _band"
    )
    bucket_window = f"PARTITION BY {listed(group_cols)} ORDER BY _band"
    histogram_df = aggregate(
        bucketed_df, [*group_cols, "_band"], _rows="count(*)"
    ).selectExpr(
        "*",
        f"sum(_rows) OVER ({bucket_window}) AS _through",
        f"sum(_rows) OVER ({bucket_window} {WHOLE_PARTITION}) AS row_count",
    )
    median_buckets_df = materialize(
        histogram_df.filter(_CONTAINS_MEDIAN_SQL), "median-bands"
    )

    bucket_cols = [*group_cols, "_band"]
    median_buckets_df = median_buckets_df.selectExpr(
        *bucket_cols, "row_count", "_through - _rows AS _below"
    )
    value_counts_df = aggregate(
        join_null_safe(bucketed_df, broadcast_if_small(median_buckets_df), bucket_cols),
        [*bucket_cols, "row_count", "_below", "_size"],
        _rows="count(*)",
    )
    ranked_df = with_running_total(
        value_counts_df, bucket_cols, ["_size"], "_rows", "_rank"
    )
    return aggregate(
        ranked_df.selectExpr("*", "_below + _rank AS _through").filter(
            _CONTAINS_MEDIAN_SQL
        ),
        [*group_cols, "row_count"],
        median="(min(_size) + max(_size)) * 0.5",
    )
