"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from tallymill.llm import edit_trails
from tallymill.llm.conversation_repair import (
    COUNT_COLUMNS,
    repair_conversations,
    summarize_repairs,
)
from tallymill.llm.edit_trails import END, Trail, find_min_cost_edits
from tests.llm.corpus import MANY_PARTITIONS_CONF
from tests.llm.plain_conversations import (
    SCHEMA,
    group_by_conversation,
    generate_messy_conversations,
    reference_repair,
)
from tests.support.checks import configured, get_physical_plan, collect_sorted


def make_turns(pattern):
    texts = (
        "" if s == "-" else f"{n}{'.' * s.islower()}" for n, s in enumerate(pattern)
    )
    return list(zip(range(len(pattern)), pattern.lower(), texts))


def collect_repairs(df):
    turns = {}
    for row in sorted(df.collect(), key=lambda row: row.part or 0):
        turns.setdefault(row.conv_id, []).extend(
            (turn.role, turn.text) for turn in row.turns
        )
    totals = summarize_repairs(df).select("conv_id", *COUNT_COLUMNS, "audit").collect()
    return {conv_id: (*rest, turns[conv_id]) for conv_id, *rest in totals}


def test_min_cost_edits_match_reference_for_all_short_patterns():
    for pattern in (
        "".join(letters) for n in range(5) for letters in product("suaoU-", repeat=n)
    ):
        assert (
            find_min_cost_edits(pattern)[END]
            == reference_repair(make_turns(pattern))[5:7]
        ), pattern


@pytest.mark.parametrize("modulus", [1, 3, 2**61 - 1])
def test_trails_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(edit_trails, "_HASH_MODULUS", modulus)
    rng, trails = random.Random(1), {(): Trail()}
    for _ in range(300):
        prefix = rng.choice(list(trails)[-4:])
        symbol = rng.randrange(3)
        trails.setdefault((*prefix, symbol), Trail(trails[prefix], symbol))
    assert max(map(len, trails)) > 64
    for left, right in product(trails, repeat=2):
        assert trails[left].precedes(trails[right]) == (left < right)
    pattern = "".join(rng.choices("uuaaoSUA-", k=120))
    assert (
        find_min_cost_edits(pattern)[END] == reference_repair(make_turns(pattern))[5:7]
    )


def test_repairs_example_conversation_with_one_shuffle(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", "Why"),
        (3, "user", "Why"),
        (5, "tool", "Because."),
        (6, "user", " "),
    ]
    repaired_df = repair_conversations(
        spark.createDataFrame([(9, *turn) for turn in turns], SCHEMA)
    )
    (row,) = repaired_df.collect()
    assert row[:-1] == (9, None, 1, 1, 1, 1, 4, 11, "KIKKDRD")
    assert list(map(tuple, row.turns)) == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (1, "assistant", "Hello!", "K"),
        (2, "user", "Why", "K"),
        (5, "assistant", "Because.", "R"),
    ]
    assert (
        get_physical_plan(repaired_df).partition("Initial Plan")[0].count("Exchange")
        == 1
    )


@pytest.mark.parametrize("part_bytes", [4_000_000, 4000, 1])
def test_repairs_match_reference_for_any_part_size(spark, part_bytes):
    turns = generate_messy_conversations(random.Random(2), 60, 24)
    turns += [(None, 1, "user", "Hi.")] * 30 + [
        (None, None, None, None),
        (100, None, "user", ""),
    ]
    turns += [(101, 0, "user", "long " * 300_000)]
    expected = {
        conv_id: reference_repair(conv_turns)
        for conv_id, conv_turns in group_by_conversation(turns).items()
    }
    df = spark.createDataFrame(turns, SCHEMA).selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("conversation", "part", "row", "total", "`a.b`")
        ),
    )
    with configured(spark, MANY_PARTITIONS_CONF if part_bytes == 4000 else {}):
        repaired_df = repair_conversations(df, part_bytes=part_bytes)
        assert collect_repairs(repaired_df) == expected
    assert (
        collect_sorted(repaired_df, "max(length(replace(audit, 'I')))")[0][0]
        <= part_bytes // 1024 + 1
    )


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    extreme_turns = [
        (1, -(2**63), "user", "First."),
        (1, 2**63 - 1, "assistant", "Last."),
    ]
    repaired_df = repair_conversations(spark.createDataFrame(extreme_turns, SCHEMA))
    assert collect_sorted(repaired_df, "gaps", "audit") == [(None, "KK")]
