"""Ordered window operations for groups that are too large for one task.

A standard window processes each group in a single task. These operators instead range-partition
the rows evenly, run the window within each partition and then correct the results at partition
boundaries. The number of boundaries is limited by the shuffle partition count, not the data size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id

from tallymill.functions.keys import listed, quoted
from tallymill.functions.windows import nulls_last
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_null_safe
from tallymill.session import materialize


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of a column within each group.

    Rows sort ascending with nulls last. Tied rows share a total that includes all of them.
    """
    local_window = f"OVER (PARTITION BY _slice, {listed(group_cols)} ORDER BY {nulls_last(order_cols)})"
    partitioned_df = materialize(
        _assign_range_partitions(df, [*group_cols, *order_cols]).selectExpr(
            "*",
            f"sum({value_col}) {local_window} AS _local",
            f"row_number() {local_window} = 1 AS _opens",
        ),
        "running-total",
    )

    # At most one group crosses each boundary, so both lookups have at most one row per boundary.
    preceding_window = f"""OVER (PARTITION BY {listed(group_cols)} ORDER BY _slice
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    offsets_df = (
        aggregate(partitioned_df, [*group_cols, "_slice"], _sum=f"sum({value_col})")
        .selectExpr(
            *map(quoted, group_cols),
            "_slice",
            f"sum(_sum) {preceding_window} AS _before",
        )
        .filter("_before IS NOT NULL")
    )
    joined_df = join_null_safe(
        partitioned_df, broadcast(offsets_df), ["_slice", *group_cols], "left"
    )
    boundary_ties_df = aggregate(
        joined_df.filter("_opens AND _before IS NOT NULL"),
        [*group_cols, *order_cols],
        _tied="max_by(_before + _local, _slice)",
    )
    return join_null_safe(
        joined_df, broadcast(boundary_ties_df), [*group_cols, *order_cols], "left"
    ).selectExpr(
        *map(quoted, df.columns),
        f"coalesce(_tied, _before + _local, _local) AS {output_col}",
    )


def forward_fill(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    fill_cols: Sequence[str],
) -> DataFrame:
    """Fill nulls in ``fill_cols`` with the last preceding non-null value in the group.

    The order columns must uniquely identify each row within a group.
    """
    other_cols = [quoted(name) for name in df.columns if name not in fill_cols]
    local_window = (
        f"PARTITION BY _slice, {listed(group_cols)} ORDER BY {nulls_last(order_cols)}"
    )
    partitioned_df = materialize(
        _assign_range_partitions(df, [*group_cols, *order_cols]).selectExpr(
            *other_cols,
            *(
                f"last({name}, true) OVER ({local_window}) AS {name}"
                for name in fill_cols
            ),
            "_slice",
            f"lead(_slice) OVER ({local_window}) IS NULL AS _closes",
        ),
        "carried-forward",
    )

    # At most one group crosses each boundary, so this lookup has at most one row per boundary.
    preceding_window = f"""OVER (PARTITION BY {listed(group_cols)} ORDER BY _slice
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    last_values = ", ".join(
        f"last({name}, true) {preceding_window} AS {name}" for name in fill_cols
    )
    prior_values_df = (
        partitioned_df.filter("_closes")
        .selectExpr(
            *map(quoted, group_cols),
            "_slice",
            f"if(count(*) {preceding_window} > 0, struct({last_values}), NULL) AS _before",
        )
        .filter("_before IS NOT NULL")
    )
    joined_df = join_null_safe(
        partitioned_df, broadcast(prior_values_df), ["_slice", *group_cols], "left"
    )
    return joined_df.selectExpr(
        *other_cols,
        *(f"coalesce({name}, _before.{name}) AS {name}" for name in fill_cols),
    )


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the order columns of the preceding row in the group, null for the first.

    The order columns must uniquely identify each row within a group.
    """
    columns = list(map(quoted, df.columns))
    group_struct = f"struct({listed(group_cols)})"
    order_struct = f"struct({listed(order_cols)})"
    local_window = (
        f"OVER (PARTITION BY _slice ORDER BY {nulls_last([*group_cols, *order_cols])})"
    )
    partitioned_df = materialize(
        _assign_range_partitions(df, [*group_cols, *order_cols]).selectExpr(
            *columns,
            f"if(lag({group_struct}) {local_window} = {group_struct}, lag({order_struct}) {local_window}, NULL)"
            " AS previous",
            f"lag(_slice) {local_window} IS NULL AS _opens",
            f"lead(_slice) {local_window} IS NULL AS _closes",
        ),
        "previous-row",
    )
    group_window = (
        f"OVER (PARTITION BY {listed(group_cols)} ORDER BY {nulls_last(order_cols)})"
    )
    first_rows_df = (
        partitioned_df.filter("_opens OR _closes")
        .selectExpr(
            *columns, "_opens", f"lag({order_struct}) {group_window} AS previous"
        )
        .filter("_opens")
    )
    other_rows_df = partitioned_df.filter("NOT _opens").drop("_closes")
    return other_rows_df.unionByName(first_rows_df).drop("_opens")


def build_validity_intervals(
    df: DataFrame, group_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each group's consecutive equal values into ``[valid_from, valid_to)`` intervals.

    A value is valid until the group's next row, and the last interval is open-ended. Null is
    treated as a regular value. Rows with the same group and ``time_col`` must be duplicates.
    """
    quoted_keys = list(map(quoted, group_cols))
    value_col = quoted(value_col)
    local_window = (
        f"OVER (PARTITION BY _slice ORDER BY {nulls_last([*group_cols, 'valid_from'])})"
    )
    group_struct = f"struct({listed(group_cols)})"
    state_struct = f"struct({listed(group_cols)}, {value_col})"
    versions_df = df.selectExpr(
        *quoted_keys, f"{quoted(time_col)} AS valid_from", value_col
    )
    partitioned_df = materialize(
        _assign_range_partitions(versions_df, [*group_cols, "valid_from"])
        .selectExpr(
            "*", f"lag({state_struct}) {local_window} <=> {state_struct} AS _repeats"
        )
        .filter("NOT _repeats")
        .selectExpr(
            "* EXCEPT (_repeats)",
            f"if(lead({group_struct}) {local_window} = {group_struct}, lead(valid_from) {local_window}, NULL)"
            " AS valid_to",
            f"lag(_slice) {local_window} IS NULL OR lead(_slice) {local_window} IS NULL AS _at_cut",
        ),
        "value-spans",
    )

    # An interval left open at a partition boundary merges with the next one or ends at its start.
    group_window = (
        f"OVER (PARTITION BY {listed(group_cols)} ORDER BY _slice, valid_from)"
    )
    is_continuation = f"lag(valid_to IS NULL, 1, false) {group_window} AND lag({value_col}) {group_window} <=> {value_col}"
    boundary_df = partitioned_df.filter("_at_cut").selectExpr(
        "*",
        f"coalesce(valid_to, lead(valid_from) {group_window}) AS _until",
        f"{is_continuation} AS _runs_on",
    )
    merged_df = aggregate(
        boundary_df.selectExpr("*", f"count_if(NOT _runs_on) {group_window} AS _span"),
        [*quoted_keys, value_col, "_span"],
        valid_from="min(valid_from)",
        valid_to="max_by(_until, _slice)",
    )
    columns = [*quoted_keys, "valid_from", "valid_to", value_col]
    return (
        partitioned_df.filter("NOT _at_cut")
        .select(columns)
        .unionByName(merged_df.select(columns))
    )


def _assign_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Repartition by range and add the partition ID as ``_slice``. Ties may span partitions."""
    sort_keys = [col(quoted(column)).asc_nulls_last() for column in order_cols]
    return (
        df.withColumn("_slice", spark_partition_id())
        .repartitionByRange(*sort_keys, "_slice")
        .withColumn("_slice", spark_partition_id())
    )
