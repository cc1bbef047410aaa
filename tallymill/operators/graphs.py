"""Iterative graph algorithms. Node IDs are strings, and edges stay within a ``source_relation``.

Each iteration is materialized to shared scratch storage, so executor loss costs at most one of them.
"""

from pyspark.sql import DataFrame

from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import join_aggregated
from tallymill.session import materialize_and_count

# Pointer jumps between materializations. Three jumps quadruple the depth reached per iteration.
_JUMPS_PER_PASS = 3


def resolve_roots(nodes_df: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``link`` to its root by pointer jumping, in O(log n) iterations.

    Returns the ``root``, ``depth`` and ``ending`` of each linked node. ``ending`` is ``original`` if
    the root is a node without a link, ``missing`` if the root is not a known node, or ``cycle``,
    with null root and depth, if the links lead into a cycle.
    """
    walks_df, unresolved_count = _materialize_walks(_init_walks(nodes_df))
    resolved_dfs = []
    while unresolved_count:
        all_walks_df = union_by_name([*resolved_dfs, walks_df])
        resolved_dfs.append(walks_df.filter("ending IS NOT NULL"))
        prev_unresolved_count = unresolved_count
        walks_df, unresolved_count = _materialize_walks(
            _extend_walks(walks_df.filter("ending IS NULL"), all_walks_df)
        )
        # Each iteration resolves the shortest acyclic walk, so no progress means only cycles remain.
        if unresolved_count == prev_unresolved_count:
            break
    return union_by_name([*resolved_dfs, walks_df]).selectExpr(
        "source_relation",
        "node",
        "if(ending IS NULL, NULL, reached) AS root",
        "int(if(ending IS NULL, NULL, depth)) AS depth",
        "coalesce(ending, 'cycle') AS ending",
    )


def _init_walks(nodes_df: DataFrame) -> DataFrame:
    targets_df = nodes_df.selectExpr(
        "source_relation", "node AS reached", "link IS NULL AS is_end"
    )
    return (
        nodes_df.filter("link IS NOT NULL")
        .selectExpr("source_relation", "node", "link AS reached")
        .join(targets_df, ["reached", "source_relation"], "left")
        .selectExpr(
            "source_relation",
            "node",
            "reached",
            "1L AS depth",
            "CASE WHEN is_end IS NULL THEN 'missing' WHEN is_end THEN 'original' END AS ending",
        )
    )


def _extend_walks(walks_df: DataFrame, all_walks_df: DataFrame) -> DataFrame:
    """Extend each walk by appending the known walk that starts at its last node."""
    onward_df = all_walks_df.selectExpr(
        "source_relation", "node AS reached", "struct(reached, depth, ending) AS onward"
    )
    for _ in range(_JUMPS_PER_PASS):
        walks_df = walks_df.join(
            onward_df, ["reached", "source_relation"], "left"
        ).selectExpr(
            "source_relation",
            "node",
            "coalesce(onward.reached, reached) AS reached",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(ending, onward.ending) AS ending",
        )
    return walks_df


def _materialize_walks(walks_df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_and_count(walks_df, "walks", "ending IS NULL")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its ``component``, omitting the minimum itself.

    Edges are pairs of ``node`` and ``other``. The algorithm alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
    never grows, and a node's neighbours are only ever aggregated to their minimum.
    """
    edges_df = edges_df.filter("node <> other").selectExpr(
        "source_relation", "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges_df, changed_count = materialize_and_count(
        edges_df.distinct(), "edges", "true"
    )
    while changed_count:
        edges_df, changed_count = materialize_and_count(
            _small_star(_large_star(edges_df)), "edges", "moved"
        )
    return edges_df.selectExpr("source_relation", "high AS node", "low AS component")


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum neighbour of the given endpoint, or null if none is smaller."""
    min_neighbours_df = aggregate(
        edges_df, [f"high AS {endpoint_col}", "source_relation"], least="min(low)"
    )
    return join_aggregated(
        edges_df, min_neighbours_df, [endpoint_col, "source_relation"]
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return _with_min_neighbour(edges_df, "low").selectExpr(
        "source_relation",
        "high",
        "coalesce(least, low) AS low",
        "least IS NOT NULL AS moved",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    rewired_df = _with_min_neighbour(edges_df, "high").selectExpr(
        "source_relation",
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return aggregate(
        rewired_df, ["high", "low", "source_relation"], moved="bool_or(moved)"
    )
