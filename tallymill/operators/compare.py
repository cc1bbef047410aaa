"""Compare the prod and dev builds of a table, whose schemas may differ.

Columns are matched by name. If a column's type changed, it is compared numerically when both types
are numeric, and as a string otherwise. Null equals null, NaN equals NaN, and duplicates are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from pyspark.sql.types import MapType, NumericType

from tallymill.functions.keys import is_hash_safe_type, quoted, text_literal, value_hash
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import (
    CANDIDATE_COLUMN,
    can_hash,
    anti_join_keys,
    bloom_hash_sql,
    join_null_safe,
    mark_candidates,
    restrict,
)
from tallymill.session import materialize

# Bit flags for which builds contain a row or value. Aggregations combine them with bit_or.
_PROD, _DEV, _BOTH = 1, 2, 3


def compare_schemas(prod: DataFrame, dev: DataFrame) -> DataFrame:
    """Return each ``column_name`` with its ``prod_type`` and ``dev_type`` (null if missing)."""
    return prod.sparkSession.range(0, 1, numPartitions=1).select(
        inline(_column_types_array(prod, dev))
    )


def diff_tables(
    prod: DataFrame, dev: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return distinct rows found in only one build, with the shared columns and their ``source``.

    The builds are first compared by a 128-bit row hash. Only rows with an unmatched hash, plus some
    false positives, are then shuffled in full, in one aggregation that covers both directions.
    """
    prod, dev = _align_schemas(prod.drop(*ignore), dev.drop(*ignore))
    columns = [quoted(name) for name in prod.columns]
    combined_df = _union_with_side(prod, dev)
    if can_hash(prod, prod.columns):
        hash_exprs = [
            bloom_hash_sql(prod.columns),
            f"{value_hash(columns, seed=1)} AS _second_hash",
        ]
        unmatched_df = aggregate(
            combined_df, hash_exprs, _sides="bit_or(_side)"
        ).filter(f"_sides <> {_BOTH}")
        combined_df = mark_candidates(combined_df, prod.columns, unmatched_df).filter(
            CANDIDATE_COLUMN
        )
    return (
        aggregate(combined_df, columns, _sides="bit_or(_side)")
        .filter(f"_sides <> {_BOTH}")
        .selectExpr(
            *columns, f"if(_sides = {_PROD}, 'from prod', 'from dev') AS source"
        )
    )


def count_diff_rows(prod: DataFrame, dev: DataFrame, diff_df: DataFrame) -> DataFrame:
    """Count the rows in each build and in their :func:`diff_tables` result, per connection."""
    dfs_by_metric = {
        "prod_rows": prod,
        "dev_rows": dev,
        "only_in_prod": diff_df.filter("source = 'from prod'"),
        "only_in_dev": diff_df.filter("source = 'from dev'"),
    }
    counts_df = aggregate(
        union_by_name(
            df.selectExpr("source_relation", f"1 AS {metric}")
            for metric, df in dfs_by_metric.items()
        ),
        ["source_relation"],
        **{metric: f"count({metric})" for metric in dfs_by_metric},
    )
    return counts_df.selectExpr("*", "only_in_prod + only_in_dev = 0 AS passed")


def count_column_changes(
    prod: DataFrame, dev: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the ``status`` and number of changed lines for each connection and column.

    A line is a distinct key within a connection. It counts as changed in a column if both builds
    contain it with different value sets. Status is ``added``, ``removed``, ``changed`` or ``same``.

    Nearly all lines have one row in each build. These are compared in a join that carries only the
    columns whose checksums over those lines differ. The remaining lines are unpivoted, so duplicate
    keys never cause a many-to-many join.
    """
    key_cols = list(dict.fromkeys([*key_cols, "source_relation"]))
    aligned_dfs = _align_schemas(prod, dev)
    if missing_cols := [
        name for name in key_cols if name not in aligned_dfs[0].columns
    ]:
        raise ValueError(f"both builds must have the key columns {missing_cols}")
    value_cols = [name for name in aligned_dfs[0].columns if name not in key_cols]

    line_counts_df = _line_counts(*aligned_dfs, key_cols)
    unpaired_df = line_counts_df.filter("unpaired IS NOT NULL")
    change_dfs = [
        line_counts_df.selectExpr(
            "source_relation", "string(NULL) AS column_name", "0L AS changed"
        )
    ]
    if value_cols:
        paired_dfs = [
            anti_join_keys(df, unpaired_df.select("unpaired.*")) for df in aligned_dfs
        ]
        if candidate_cols := _find_possibly_changed_columns(
            *paired_dfs, key_cols, value_cols
        ):
            change_dfs.append(
                _count_changed_values(*paired_dfs, key_cols, candidate_cols)
            )
        dup_keys_df = unpaired_df.filter(f"sides = {_BOTH}").select("unpaired.*")
        change_dfs.append(
            _count_changed_value_sets(
                *(restrict(df, dup_keys_df) for df in aligned_dfs), key_cols, value_cols
            )
        )

    sides_by_metric = {
        "matched_lines": _BOTH,
        "only_in_prod": _PROD,
        "only_in_dev": _DEV,
    }
    connection_counts_df = aggregate(
        line_counts_df,
        ["source_relation"],
        **{
            metric: f"sum(if(sides = {sides}, lines, 0))"
            for metric, sides in sides_by_metric.items()
        },
    )
    join_cols = ["source_relation", "column_name"]
    return join_null_safe(
        connection_counts_df.select("*", inline(_column_types_array(prod, dev))),
        aggregate(union_by_name(change_dfs), join_cols, changed="sum(changed)"),
        join_cols,
        "left",
    ).selectExpr(
        *join_cols,
        """CASE WHEN prod_type IS NULL THEN 'added' WHEN dev_type IS NULL THEN 'removed'
            WHEN changed > 0 THEN 'changed' ELSE 'same' END AS status""",
        *sides_by_metric,
        "if(prod_type IS NULL OR dev_type IS NULL, NULL, coalesce(changed, 0)) AS changed_lines",
    )


def _column_types_array(prod: DataFrame, dev: DataFrame) -> Column:
    def to_literal(value: str | None) -> str:
        return "string(NULL)" if value is None else text_literal(value)

    prod_types = dict(prod.dtypes)
    dev_types = dict(dev.dtypes)
    struct_exprs = (
        f"named_struct('column_name', {to_literal(name)}, 'prod_type', {to_literal(prod_types.get(name))},"
        f" 'dev_type', {to_literal(dev_types.get(name))})"
        for name in prod_types | dev_types
    )
    return F.expr(f"array({', '.join(struct_exprs)})")


def _align_schemas(prod: DataFrame, dev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Select the shared columns of both builds, cast to matching types that Spark can compare."""
    dev_types = {field.name: field.dataType for field in dev.schema}
    select_exprs = {}
    for field in (field for field in prod.schema if field.name in dev_types):
        expr, types = quoted(field.name), (field.dataType, dev_types[field.name])
        if types[0].simpleString() == types[1].simpleString():
            if isinstance(field.dataType, MapType):
                expr = f"sort_array(map_entries({expr}))"
        elif all(isinstance(dtype, NumericType) for dtype in types):
            expr = f"CAST({expr} AS {prod.select(expr).union(dev.select(expr)).dtypes[0][1]})"
        else:
            expr = f"string({expr})"
        select_exprs[field.name] = f"{expr} AS {quoted(field.name)}"
    if not select_exprs:
        raise ValueError("the builds have no column in common")
    return prod.selectExpr(*select_exprs.values()), dev.selectExpr(
        *select_exprs.values()
    )


def _union_with_side(prod: DataFrame, dev: DataFrame) -> DataFrame:
    return prod.selectExpr("*", f"{_PROD} AS _side").union(
        dev.selectExpr("*", f"{_DEV} AS _side")
    )


def _distinct_rows(prod: DataFrame, dev: DataFrame) -> DataFrame:
    return aggregate(
        _union_with_side(prod, dev), map(quoted, prod.columns), _sides="bit_or(_side)"
    )


def _line_counts(prod: DataFrame, dev: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count ``lines`` by ``sides``, the builds that contain them.

    A key that does not occur exactly once in each build gets its own row, with ``unpaired`` set.
    """
    quoted_keys = [quoted(name) for name in key_cols]
    lines_df = aggregate(
        _union_with_side(prod, dev),
        quoted_keys,
        _sides="bit_or(_side)",
        _rows="count(*)",
    )
    is_pair = f"_rows = 2 AND _sides = {_BOTH}"
    unpaired_expr = f"if({is_pair}, NULL, struct({', '.join(quoted_keys)})) AS unpaired"
    counts_df = aggregate(
        lines_df,
        ["source_relation", "_sides AS sides", unpaired_expr],
        lines="count(*)",
    )
    return materialize(counts_df, "line-counts")


def _find_possibly_changed_columns(
    prod: DataFrame, dev: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> list[str]:
    """Return the columns that may differ between two builds with the same unique keys.

    Each value is hashed with its key, so the hashes of an unchanged column XOR to zero without
    shuffling the rows. For a changed column, that happens with probability 2^-64.
    """
    hashable_cols = [
        name for name in value_cols if is_hash_safe_type(prod.schema[name].dataType)
    ]
    if not hashable_cols or not can_hash(prod, key_cols):
        return list(value_cols)
    hashed_df = prod.union(dev).selectExpr("*", bloom_hash_sql(key_cols))
    checksum_exprs = (
        f"bit_xor({value_hash(['_hash', quoted(name)])})" for name in hashable_cols
    )
    checksums = dict(zip(hashable_cols, hashed_df.selectExpr(*checksum_exprs).first()))
    return [name for name in value_cols if name not in checksums or checksums[name]]


def _count_changed_values(
    prod: DataFrame, dev: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    dev_aliases = {name: f"_dev_{i}" for i, name in enumerate(value_cols)}
    counts_df = aggregate(
        join_null_safe(prod, dev.withColumnsRenamed(dev_aliases), key_cols),
        ["source_relation"],
        **{
            alias: f"count_if(NOT {quoted(name)} <=> {alias})"
            for name, alias in dev_aliases.items()
        },
    )
    stack_args = ", ".join(
        f"{text_literal(name)}, {alias}" for name, alias in dev_aliases.items()
    )
    return counts_df.selectExpr(
        "source_relation",
        f"stack({len(dev_aliases)}, {stack_args}) AS (column_name, changed)",
    )


def _count_changed_value_sets(
    prod: DataFrame, dev: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count lines whose value sets differ. Unpivots to one field per type to avoid string casts."""
    types = dict(prod.dtypes)
    slot_types = {
        f"slot_{i}": dtype
        for i, dtype in enumerate(sorted({types[name] for name in value_cols}))
    }

    def build_value_struct(name: str) -> str:
        slot_exprs = (
            f"'{slot}', CAST({quoted(name) if dtype == types[name] else 'NULL'} AS {dtype})"
            for slot, dtype in slot_types.items()
        )
        return f"named_struct('column_name', {text_literal(name)}, {', '.join(slot_exprs)})"

    # Colocate each line's rows so partial aggregation deduplicates values before the shuffle.
    distinct_df = _distinct_rows(prod, dev).hint(
        "rebalance", *(col(quoted(name)) for name in key_cols)
    )
    unpivoted_df = distinct_df.selectExpr(
        "source_relation",
        f"struct({', '.join(map(quoted, key_cols))}) AS line",
        "_sides",
        f"inline(array({', '.join(map(build_value_struct, value_cols))}))",
    )
    group_cols = ["source_relation", "column_name"]
    value_sides_df = aggregate(
        unpivoted_df, [*group_cols, "line", *slot_types], sides="bit_or(_sides)"
    )
    return aggregate(
        value_sides_df.filter(f"sides <> {_BOTH}"),
        group_cols,
        changed="count(DISTINCT line)",
    )
