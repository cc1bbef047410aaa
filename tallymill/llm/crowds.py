"""Generate candidate pairs of nodes that share a key, without a pair explosion on hot keys.

An entry maps a ``node`` to a blocking ``key``, either a rare shingle or an LSH band bucket. Two
entries with the same key are size-compatible if neither's ``size`` exceeds the other's ``reach``.
A node's candidates are the entries whose reach is at least its size and that are not already known
to be in its connected component. Candidates are counted first, using group sizes alone. Only nodes
with few candidates are expanded into pairs, so each pass emits a bounded number of pairs per node
regardless of group size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_aggregated
from tallymill.session import materialize_and_count


@dataclass(frozen=True)
class KeyCollisions:
    """The ``entries`` whose keys span multiple components.

    ``crowded`` holds the nodes that exceed the candidate limit, or None if there are none.
    ``is_outsider`` is true for entries outside the component with the most entries for their key.
    """

    entries: DataFrame
    crowded: DataFrame | None

    def pairs(self) -> DataFrame:
        """Pair each ``node`` within the candidate limit with every size-compatible ``other``."""
        left_df = self.entries
        if self.crowded is not None:
            left_df = left_df.join(self.crowded, "node", "left_anti")
        right_df = self.entries.selectExpr(
            "key",
            "struct(reach, is_outsider) AS kind",
            "struct(node, component, size) AS partner",
        )
        # Join on the distinct kinds first, so each entry expands only to the counted candidates.
        return (
            join_aggregated(
                left_df, right_df.select("key", "kind").distinct(), ["key"], "inner"
            )
            .filter("size <= kind.reach AND (is_outsider OR kind.is_outsider)")
            .join(right_df, ["key", "kind"])
            .filter("component <> partner.component AND partner.size <= reach")
            .selectExpr("node", "partner.node AS other")
        )

    def probes(self, sample_size: int) -> DataFrame:
        """Sample up to about ``sample_size`` candidates for each ``node`` over the limit.

        These pairs let a dense cluster merge without enumerating all of its pairs.
        """
        return (
            self.entries.join(self.crowded, "node")
            .filter(f"is_outsider AND pmod(xxhash64(key, node), keys) < {sample_size}")
            .selectExpr("node", "leader AS other")
        )


def find_key_collisions(
    entries_df: DataFrame, components_df: DataFrame, max_candidates_expr: str
) -> KeyCollisions | None:
    """Count each node's candidates, or return None if no key spans multiple components.

    A node is added to ``crowded`` if its candidates, counted once per shared key, exceed
    ``max_candidates_expr``. This SQL expression may aggregate over the node's colliding keys.
    """
    labelled_df = with_component(entries_df, components_df)
    groups_df = aggregate(
        labelled_df, ["key", "component"], members="count(*)", first="min(node)"
    )
    key_stats_df = aggregate(
        groups_df, ["key"], top="max(struct(members, component, first))", n="count(*)"
    )
    collisions_df = join_aggregated(
        labelled_df, key_stats_df.filter("n > 1"), ["key"], "inner"
    ).selectExpr(
        *labelled_df.columns,
        "component <> top.component AS is_outsider",
        "top.first AS leader",
    )
    entries_df, row_count = materialize_and_count(
        collisions_df, "contested-keys", "true"
    )
    if not row_count:
        return None
    node_stats_df = aggregate(
        join_aggregated(
            entries_df, _cumulative_counts_by_size(entries_df), ["key", "size"], "inner"
        ),
        ["node"],
        keys="count(*)",
        is_crowded=f"sum(if(is_outsider, holders, outsiders)) > {max_candidates_expr}",
    )
    over_limit_df, row_count = materialize_and_count(
        node_stats_df.filter("is_crowded"), "crowded-nodes", "true"
    )
    return KeyCollisions(
        entries_df, over_limit_df.select("node", "keys") if row_count else None
    )


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, which is its own id unless connected to a smaller one."""
    joined_df = df.join(components_df, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _cumulative_counts_by_size(entries_df: DataFrame) -> DataFrame:
    """Count all entries (``holders``) and ``outsiders`` with reach >= size, per key and size."""
    unpivoted_df = entries_df.selectExpr(
        "key", "is_outsider", "stack(2, reach, 1, size, 0) AS (size, held)"
    )
    counts_df = aggregate(
        unpivoted_df,
        ["key", "size"],
        holders="sum(held)",
        outsiders="sum(if(is_outsider, held, 0))",
    )
    window_clause = "OVER (PARTITION BY key ORDER BY size DESC)"
    return counts_df.selectExpr(
        "key",
        "size",
        *(
            f"sum({name}) {window_clause} AS {name}"
            for name in ("holders", "outsiders")
        ),
    )
