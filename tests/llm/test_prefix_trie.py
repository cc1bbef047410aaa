"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from tallymill.llm import prefix_trie
from tallymill.llm.perfect_hash import NO_SLOT, PerfectHash
from tallymill.llm.prefix_trie import build_prefix_trie
from tallymill.llm.turns import sha256_concat_by_key
from tests.llm.plain_conversations import (
    SCHEMA,
    group_by_conversation,
    build_reference_trie,
)
from tests.support.checks import configured, sort_nulls_last, collect_sorted


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_digests(count):
    digests = np.random.default_rng(count).integers(
        2**64, size=(2 * count + 9, 2), dtype=np.uint64
    )
    digests[::2, 0] = 7
    known_digests = digests[:count]
    unknown_digests = digests[count:]
    table = PerfectHash.of(np.concatenate([known_digests, known_digests[::3]]))
    assert sorted(table.slots(known_digests)) == list(range(count))
    assert (table.digests[table.slots(known_digests)] == known_digests).all()
    assert (table.slots(unknown_digests) == NO_SLOT).all()
    assert sum(table.sizes) <= 4 * count + 128


def generate_branching_conversations():
    """Generate conversations that mostly share a first turn, including duplicates, prefixes and a few long ones."""
    rng, sequences = random.Random(4), [[]]
    turns = [
        ("user", "Hi."),
        ("assistant", "Hi."),
        ("user", "é😀"),
        (None, None),
        ("u", "serHi."),
    ]
    for length in [*range(6)] * 12 + [40, 30, 20]:
        parent = rng.choice(sequences)
        sequence = parent[: rng.randint(1, 50)] + rng.choices(turns, k=length)
        sequences.append(
            sequence[: rng.choice([2, 3, 7, 60])] if length < 20 else sequence
        )
    sequences.append([("user", "long " * 300_000)])
    conv_ids = rng.sample([None, *range(-9, len(sequences) - 10)], len(sequences))
    return conv_ids, [
        (conv_id, 3 * pos if pos else None, *turn)
        for conv_id, sequence in zip(conv_ids, sequences)
        for pos, turn in enumerate(sequence)
    ]


@pytest.mark.parametrize("sizes", [{}, {"band_turns": 4, "shard_turns": 100}])
def test_trie_matches_reference_regardless_of_band_and_shard_sizes(spark, sizes):
    conv_ids, turns = generate_branching_conversations()
    turns_by_conv = group_by_conversation(turns)
    expected = build_reference_trie(
        {conv_id: [turn[1:] for turn in turns_by_conv[conv_id]] for conv_id in conv_ids}
    )
    turns_df = spark.createDataFrame(turns, SCHEMA).selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("conversation", "depth", "size", "content")
        ),
    )
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conv_ids * 2], "conv_id long"
    )
    trie = build_prefix_trie(turns_df, conv_ids_df, **sizes)
    assert collect_sorted(trie.nodes) == sort_nulls_last(node[:-1] for node in expected)
    assert collect_sorted(trie.endings) == sort_nulls_last(
        (conv_id, *node[:2]) for node in expected for conv_id in node[-1]
    )


def test_tied_and_duplicate_turns_sort_consistently_across_conversations(spark):
    tied_turns = [(0, "user", "a"), (0, "user", "bb"), (0, "user", "bb")]
    turns = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    nodes_df = build_prefix_trie(spark.createDataFrame(turns, SCHEMA)).nodes
    assert collect_sorted(
        nodes_df, "count(*)", "min(n_convs)", "max(saved_tokens)"
    ) == [(4, 2, 5)]


def test_empty_input_produces_no_nodes(spark):
    assert build_prefix_trie(spark.createDataFrame([], SCHEMA)).nodes.collect() == []


def test_digest_collision_raises_instead_of_merging_prefixes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_step_hash", lambda lane, seed: "xxhash64(depth)")
    with pytest.raises(RuntimeError, match="another seed"):
        build_prefix_trie(
            spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "b")], SCHEMA)
        )


def test_sha256_concat_preserves_order_across_arrow_batches(spark):
    pieces_df = spark.range(50).selectExpr(
        "nullif(least(id DIV 20, 2), 1) AS k",
        "-id AS place",
        "if(id < 40, id, NULL) AS piece",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_sorted(
            sha256_concat_by_key(pieces_df, ["k"], "place", "string(piece)", ",")
        )
    texts = [
        ",".join(map(str, numbers))
        for numbers in (range(19, -1, -1), [], range(39, 19, -1))
    ]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    assert actual == list(zip([0, 2, None], digests))
