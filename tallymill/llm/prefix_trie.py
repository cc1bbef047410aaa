"""Build a trie of conversation prefixes to measure prefix sharing for training or caching.

1. Map each turn to a node visit, keyed by a 128-bit digest of the prefix ending at that turn.
2. Group visits by digest. The conversation with the smallest id owns the node. Only the owner's
   visit contributes to the child and leaf counts, and only its text is excluded from the savings.
3. Hash-partition conversations into shards. Each shard maps digests to slots with a minimal perfect
   hash, accumulates visit counts in flat arrays, and rolls them up to the parent slots, bottom-up.
4. Sum the per-shard partial aggregates to get each node's subtree totals.

Sharding by conversation rather than by subtree avoids skew from a widely shared prefix. Very deep
conversations are split into depth bands, and each band receives the totals of the deeper bands.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tallymill.llm.perfect_hash import NO_SLOT, PerfectHash
from tallymill.llm.turns import conversation_key, with_turn_positions, read_turns
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import broadcast_if_small
from tallymill.session import materialize, materialize_and_count

_HASH_LANES = ("high", "low")
_SUM_COLUMNS = ("n_convs", "n_leaves", "saved_tokens")
_BAND_KEY = ["conversation", "band"]


@dataclass(frozen=True)
class PrefixTrie:
    """Prefix trie with nodes keyed by smallest member ``conv_id`` and ``depth`` (0 at the root).

    Attributes:
        nodes: One row per node, with ``parent_conv_id``, the member count ``n_convs``,
            ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``. A node's
            savings are the UTF-8 byte length of its last text times ``n_convs - 1``.
        endings: One row per conversation (``member``), with its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    conversations: DataFrame,
    members: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    band_turns: int = 4096,
    shard_turns: int = 200_000,
    seed: int = 0,
) -> PrefixTrie:
    """Build the trie of (role, text) sequences. ``members`` with no turns end at the root.

    Null turn numbers sort first. Ties are broken by content hash, consistently across
    conversations, and duplicate rows count as separate turns. A null role or text is treated as
    empty. Null ids form a single conversation that sorts last. Extra columns are ignored, and empty
    input yields no nodes. Texts of any length are read once and never shuffled.

    Raises:
        RuntimeError: Two different prefixes have the same digest. Retry with another ``seed``.
    """
    content_sql = "unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), 32)) AS content"
    turns = read_turns(conversations, id_column, turn_column, role_column, text_column)
    input_dfs = [
        turns.selectExpr(
            "conversation", "turn", content_sql, "octet_length(text) AS size"
        )
    ]
    if members is not None:
        input_dfs.append(members.select(conversation_key(members, id_column)))
    visits, has_multiple_bands = _build_node_visits(
        materialize(union_by_name(input_dfs), "turn-digests"), band_turns, seed
    )
    visit_counts, num_visits = materialize_and_count(
        _with_node_counts(visits), "visit-counts", "true"
    )

    sharded = union_by_name(
        [
            visit_counts,
            *(
                _build_band_boundary_rows(visit_counts, band_turns)
                if has_multiple_bands
                else []
            ),
        ]
    )
    sharded = sharded.withColumn(
        "shard", pmod(xxhash64(*_BAND_KEY), num_visits // shard_turns + 1)
    )
    id_type = visit_counts.schema["owner"].dataType.simpleString()
    numeric_fields = ", ".join(
        f"{name} long" for name in ("depth", "n_children", *_SUM_COLUMNS)
    )
    partial_counts = (
        sharded.drop(*_BAND_KEY)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _aggregate_shard_counts(shard, band_turns),
            f"conv_id {id_type}, parent_conv_id {id_type}, {numeric_fields}",
        )
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
    }
    return PrefixTrie(
        aggregate(
            partial_counts,
            ["conv_id", "depth"],
            parent_conv_id="max(parent_conv_id)",
            **sum_exprs,
        ),
        visit_counts.filter("n_convs = 1").selectExpr(
            "conversation.id AS member", "owner AS conv_id", "depth"
        ),
    )


def _build_node_visits(
    turns: DataFrame, band_turns: int, seed: int
) -> tuple[DataFrame, bool]:
    """Return each conversation's node visits, root included, and whether any exceed the first band.

    A digest is the cumulative XOR of (depth, turn content) hashes, so bands can compute partial
    digests in parallel and then combine them with those of the preceding bands.
    """
    roots = (
        turns.select("conversation")
        .distinct()
        .selectExpr("*", "0 AS rank", "0 AS size")
    )
    ranked = turns.filter("content IS NOT NULL").selectExpr(
        "*", "if(turn IS NULL, 1, 2) AS rank"
    )
    numbered = with_turn_positions(
        union_by_name([roots, ranked]), ["rank", "turn", "content"], band_turns
    )
    steps = numbered.selectExpr(
        "conversation",
        "size",
        "position = total AS is_end",
        "position - 1 AS depth",
        f"depth DIV {band_turns} AS band",
        "xxhash64(content) AS witness",
        *(f"{_step_hash(lane, seed)} AS step_{lane}" for lane in _HASH_LANES),
    )
    band_window = (
        "OVER (PARTITION BY conversation, band ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    digest_exprs = (
        f"bit_xor(step_{lane}) {band_window} AS {lane}" for lane in _HASH_LANES
    )
    visits, num_deep_visits = materialize_and_count(
        steps.selectExpr("*", *digest_exprs), "visits", "band > 0"
    )
    if not num_deep_visits:
        return visits, False

    conversation_window = "OVER (PARTITION BY conversation ORDER BY band)"
    prefix_digests = visits.filter(_is_band_end_sql(band_turns)).selectExpr(
        "conversation",
        *(
            f"bit_xor({lane}) {conversation_window} AS above_{lane}"
            for lane in _HASH_LANES
        ),
        "band + 1 AS band",
    )
    prefix_digests = broadcast_if_small(materialize(prefix_digests, "band-digests"))
    full_digest_cols = {
        lane: expr(f"{lane} ^ coalesce(above_{lane}, 0)") for lane in _HASH_LANES
    }
    return (
        visits.join(prefix_digests, _BAND_KEY, "left").withColumns(full_digest_cols),
        True,
    )


def _step_hash(lane: str, seed: int) -> str:
    return f"xxhash64({seed}, '{lane}', depth, content)"


def _is_band_end_sql(band_turns: int) -> str:
    return f"(depth + 1) % {band_turns} = 0"


def _with_node_counts(visits: DataFrame) -> DataFrame:
    """Return each visit with its node's ``owner`` and its contribution to that node's own counts.

    To detect collisions, visits with the same digest must match on depth and last turn, which
    implies the same parent. By induction from the root, they then have the same prefix.
    """
    nodes = aggregate(
        visits,
        _HASH_LANES,
        owner="min(conversation.id)",
        members="count(*)",
        is_leaf="bool_and(is_end)",
        collides="min(depth) < max(depth) OR min(witness) < max(witness)",
    )
    shared_nodes, num_collisions = materialize_and_count(
        nodes.filter("members > 1"), "nodes", "collides"
    )
    if num_collisions:
        raise RuntimeError(
            f"{num_collisions} digests stand for several prefixes; use another seed"
        )
    return visits.join(
        broadcast_if_small(shared_nodes), list(_HASH_LANES), "left"
    ).selectExpr(
        *_BAND_KEY,
        *_HASH_LANES,
        *(f"{lane} ^ step_{lane} AS parent_{lane}" for lane in _HASH_LANES),
        "depth",
        "members IS NULL OR owner <=> conversation.id AS is_owner",
        "coalesce(owner, conversation.id) AS owner",
        "bigint(is_end) AS n_convs",
        "bigint(is_owner AND coalesce(is_leaf, is_end)) AS n_leaves",
        "if(is_owner, 0L, size) AS saved_tokens",
    )


def _build_band_boundary_rows(
    visit_counts: DataFrame, band_turns: int
) -> list[DataFrame]:
    """Build two extra rows for the last visit of each non-final band.

    One carries the totals of all deeper bands. The other adds it to the next band as a parent.
    """
    band_ends = visit_counts.filter(
        f"{_is_band_end_sql(band_turns)} AND n_convs = 0"
    ).drop(*_SUM_COLUMNS)
    band_ends = band_ends.withColumn("is_owner", lit(False))
    band_totals = aggregate(
        visit_counts.filter("band > 0"),
        _BAND_KEY,
        **{name: f"sum({name})" for name in _SUM_COLUMNS},
    )
    reverse_window = "OVER (PARTITION BY conversation ORDER BY band DESC)"
    descendant_totals = band_totals.selectExpr(
        "conversation",
        *(f"sum({name}) {reverse_window} AS {name}" for name in _SUM_COLUMNS),
        "band - 1 AS band",
    )
    parent_rows = band_ends.withColumns(
        {"band": col("band") + 1} | dict.fromkeys(_SUM_COLUMNS, lit(0))
    )
    return [band_ends.join(descendant_totals, _BAND_KEY), parent_rows]


def _aggregate_shard_counts(visits: pa.Table, band_turns: int) -> pa.Table:
    """Compute partial counts for each node visited in one shard."""

    def stack_columns(*names: str) -> np.ndarray:
        return np.stack([visits[name].to_numpy() for name in names], axis=1)

    digests = stack_columns(*_HASH_LANES).view(np.uint64)
    hash_table = PerfectHash.of(digests)
    slots = hash_table.slots(digests)
    row_by_slot = np.empty(len(hash_table), np.int64)
    row_by_slot[slots] = np.arange(len(slots))
    depths = visits["depth"].to_numpy()[row_by_slot]
    parents = hash_table.slots(
        stack_columns("parent_high", "parent_low").view(np.uint64)[row_by_slot]
    )
    parents[depths == 0] = NO_SLOT

    sums = np.zeros((len(hash_table), len(_SUM_COLUMNS)), np.int64)
    np.add.at(sums, slots, stack_columns(*_SUM_COLUMNS))
    levels = np.where(parents == NO_SLOT, 0, depths % band_turns)
    slots_by_level = np.split(np.argsort(levels), np.cumsum(np.bincount(levels))[:-1])
    for level_slots in reversed(slots_by_level[1:]):
        np.add.at(sums, parents[level_slots], sums[level_slots])

    owned_node_parents = parents[slots[visits["is_owner"].to_numpy()]]
    owners = visits["owner"].take(row_by_slot)
    return pa.table(
        {
            "conv_id": owners,
            "parent_conv_id": owners.take(pa.array(parents, mask=parents == NO_SLOT)),
            "depth": depths,
            "n_children": np.bincount(
                owned_node_parents[owned_node_parents != NO_SLOT],
                minlength=len(hash_table),
            ),
            **dict(zip(_SUM_COLUMNS, sums.T)),
        }
    )
