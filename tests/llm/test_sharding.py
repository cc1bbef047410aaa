from collections import Counter
from itertools import cycle

import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tallymill.llm.sharding import (
    assign_planned_shards,
    assign_shards,
    lookup_table,
    write_shards,
)
from tests.llm.corpus import create_documents
from tests.support.checks import get_physical_plan, collect_sorted


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (10, 1009), (64, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, size):
    slot_counts = Counter(lookup_table(range(shards), size))
    assert [slot_counts[n] for n in range(shards)] == [
        len(range(n, size, shards)) for n in range(shards)
    ]


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = lookup_table(range(20), 65_537)
    after = lookup_table([shard for shard in reversed(range(20)) if shard != 7], 65_537)
    assert (
        sum(old != new for old, new in zip(before, after) if old != 7) < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), ([1, 2], 9), (range(8), 7), ([1], 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_shards_or_size(shards, size):
    with pytest.raises(ValueError):
        lookup_table(shards, size)


def test_assigns_shards_by_hash_slot_without_shuffle(spark):
    assigned_df = assign_shards(spark.range(8000).toDF("doc_id"), 8, table_size=1009)
    shard_by_slot = lookup_table(range(8), 1009)
    assignments = collect_sorted(
        assigned_df, "pmod(xxhash64(0, doc_id), 1009)", "shard"
    )
    assert all(shard_by_slot[slot] == shard for slot, shard in assignments)
    assert all(
        880 < count < 1120
        for count in Counter(shard for _, shard in assignments).values()
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(assigned_df)


def test_shard_assignment_matches_reference_maglev_hashing(spark):
    size = 101
    shards = [2, 3, 5, 9]
    shard_by_slot = {}
    preferences = {}
    for shard in shards:
        start = xxhash.xxh64_intdigest(f"start {shard}".encode()) % size
        stride = xxhash.xxh64_intdigest(f"stride {shard}".encode()) % (size - 1) + 1
        preferences[shard] = [(start + step * stride) % size for step in range(size)]
        assert sorted(preferences[shard]) == list(range(size))
    for shard, _ in zip(cycle(shards), range(size)):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard

    def hash_to_slot(key):
        seed_hash = xxhash.xxh64_intdigest(bytes(4), seed=42)
        digest = xxhash.xxh64_digest(key.to_bytes(8, "little", signed=True), seed_hash)
        return int.from_bytes(digest, signed=True) % size

    assigned_df = assign_shards(
        spark.range(-300, 300).toDF("doc_id"), shards, table_size=size
    )
    assert collect_sorted(assigned_df) == [
        (key, shard_by_slot[hash_to_slot(key)]) for key in range(-300, 300)
    ]


def test_planned_shards_are_preserved_and_shard_removal_moves_few_other_rows(spark):
    docs_df = spark.range(9000).selectExpr(
        "nullif(int(id % 9), 8) AS planned", "xxhash64(id) AS lot"
    )

    def count_reassignments(active_shards):
        assigned_df = assign_planned_shards(
            docs_df, col("planned"), col("lot"), 8, active_shards
        )
        return Counter(
            collect_sorted(
                assigned_df.filter("shard IS DISTINCT FROM planned"), "planned", "shard"
            )
        )

    assert set(count_reassignments(None)) == {(None, shard) for shard in range(8)}
    reassignments = count_reassignments(range(1, 8))
    assert all(100 < reassignments[0, shard] < 190 for shard in range(1, 8))
    assert sum(count for (planned, _), count in reassignments.items() if planned) < 70


def test_write_shards_round_trips_and_rejects_overwrite(spark, tmp_path):
    docs_df = create_documents(
        spark, ["a", "b", None, "", "c", "c"], doc_id=[None, None, 1, 2, 3, 3]
    )
    assigned_df = assign_shards(docs_df, [4, 9])
    output_dir = str(tmp_path / "shards")
    manifest_df = write_shards(assigned_df, output_dir)
    assert collect_sorted(spark.read.parquet(output_dir)) == collect_sorted(assigned_df)
    assert dict(collect_sorted(manifest_df, "shard", "n_rows")) == Counter(
        row.shard for row in assigned_df.collect()
    )
    assert assigned_df.select("doc_id", "shard").distinct().count() == 4
    with pytest.raises(AnalysisException):
        write_shards(assigned_df, output_dir)
