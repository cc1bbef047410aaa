from collections import Counter
from fractions import Fraction

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.apportionment import (
    allocate_capped_shares,
    compute_cumulative_quotas,
    sainte_lague,
)
from tallymill.llm.mixing import (
    MixConfig,
    mix_documents,
    extract_piece_texts,
    select_blocks,
)
from tests.llm.corpus import (
    MANY_PARTITIONS_CONF,
    collect_by_doc_id,
    create_documents,
    generate_text,
)
from tests.support.checks import configured, collect_sorted

RECIPE = MixConfig((3, 1, 2), budget=1.5, max_epochs=2, block_words=10, shards=4)

# Sources sort by code point, nulls last, and split 15,000 words by weights 3, 1, 2 and 3. B and the
# null source are capped at twice their size, so a and é split the remaining 9,000 in a 1:2 ratio.
SIZES = {"B": 1000, "a": 3500, "é": 3500, None: 2000}
TARGETS = {"B": 2000, "a": 3000, "é": 6000, None: 4000}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size // 25)]
    texts = [generate_text(25 + (-1) ** i * (i // 2 % 20), i) for i in range(400)]
    return create_documents(spark, [*texts, None, " "], source=[*sources, "a", "a"])


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 30)), max_size=7),
    st.integers(0, 90),
)
@settings(deadline=None, database=None)
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    votes = [v for v, _ in parties]
    limits = [limit for _, limit in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            p for p in range(len(parties)) if votes[p] and allocated[p] < limits[p]
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda p: (Fraction(votes[p], 2 * allocated[p] + 1), -p),
                )
            ] += 1
    assert sainte_lague(votes, seats, limits) == allocated


def test_small_source_gets_blocks_when_per_shard_quota_is_below_one():
    assert sainte_lague([53, 24, 23], 7, [7] * 3) == [3, 2, 2]
    assert compute_cumulative_quotas([19, 1], 20, [20, 20], 4) == [
        (5, 10, 14, 19),
        (0, 0, 1, 1),
    ]


def test_excess_is_redistributed_until_all_weighted_sources_are_capped():
    weights = list(map(Fraction, (3, 2, 1, 0)))
    assert allocate_capped_shares(Fraction(60), weights, [10, 30, 99, 99]) == [
        10,
        30,
        20,
        0,
    ]
    assert allocate_capped_shares(Fraction(600), weights, [10, 30, 99, 99]) == [
        10,
        30,
        99,
        0,
    ]


def test_sources_meet_targets_with_equal_blocks_and_balanced_shards(docs):
    words_by_source = Counter()
    block_sizes = Counter()
    shard_sizes = Counter()
    for row in select_blocks(docs, RECIPE).collect():
        assert (row.source_size, row.target) == (SIZES[row.source], TARGETS[row.source])
        assert row["size"] == len((row.text or "").split())
        word_positions = [
            (p.epoch, pos) for p in row.pieces for pos in range(p.start, p.end)
        ]
        assert row.taken == len(word_positions) == len(set(word_positions))
        assert all(
            epoch < 2 and 0 <= pos < row["size"] for epoch, pos in word_positions
        )
        words_by_source[row.source] += row.taken
        for piece in row.pieces:
            block_sizes[row.source, piece.epoch, piece.block, piece.shard] += (
                piece.end - piece.start
            )
            shard_sizes[row.source, piece.shard] += piece.end - piece.start
    assert words_by_source == TARGETS
    assert set(block_sizes.values()) == {10}
    assert shard_sizes == {
        (source, n): TARGETS[source] / 4 for source in TARGETS for n in range(4)
    }


def spark_xxhash64(*parts):
    """Compute Spark's ``xxhash64`` over byte-encoded values."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - 2**64 * (value >> 63)


def test_words_selected_per_document_match_sequential_block_sampling(docs):
    rows = select_blocks(docs, RECIPE).collect()
    expected_counts = Counter()
    seed = bytes(4)
    for source, target in TARGETS.items():
        source_docs = [
            (row.doc_id, (row.text or "").encode())
            for row in rows
            if row.source == source
        ]
        source_docs.sort(
            key=lambda doc: spark_xxhash64(seed, doc[0].to_bytes(8, "little"), doc[1])
        )
        word_doc_ids = [doc_id for doc_id, text in source_docs for _ in text.split()]
        blocks = [
            word_doc_ids[start : start + 10]
            for start in range(0, len(word_doc_ids), 10)
        ]
        block_offset = (
            spark_xxhash64(seed, source.encode()) if source else spark_xxhash64(seed)
        )
        for i in range(target // 10):
            expected_counts.update(blocks[(block_offset + i) % len(blocks)])
    assert [(row.target, row.taken) for row in rows] == [
        (TARGETS[row.source], expected_counts[row.doc_id]) for row in rows
    ]


def test_omitting_texts_preserves_selection_and_avoids_corpus_rescan(
    spark, docs, tmp_path
):
    docs.write.parquet(str(tmp_path / "corpus"))
    selected_df = select_blocks(
        spark.read.parquet(str(tmp_path / "corpus")), RECIPE, keep_texts=False
    )
    assert collect_by_doc_id(selected_df) == collect_by_doc_id(
        select_blocks(docs, RECIPE).drop("text")
    )
    assert not any("/corpus/" in file for file in selected_df.inputFiles())


def test_selection_depends_on_seed_but_not_partitioning(spark, docs):
    baseline = collect_by_doc_id(select_blocks(docs, RECIPE), "pieces")
    with configured(spark, MANY_PARTITIONS_CONF):
        assert (
            collect_by_doc_id(select_blocks(docs.repartition(7), RECIPE), "pieces")
            == baseline
        )
    reseeded_config = MixConfig(**vars(RECIPE) | {"seed": 1})
    assert collect_by_doc_id(select_blocks(docs, reseeded_config), "pieces") != baseline


def test_mix_documents_meets_targets_within_one_document(docs):
    mixed_df = mix_documents(docs, RECIPE)
    assert mixed_df.columns == docs.columns
    row_counts = Counter(collect_sorted(mixed_df))
    words_by_source = Counter()
    assert set(row_counts) <= set(collect_sorted(docs))
    assert set(row_counts.values()) == {1, 2}
    for (_, text, source), count in row_counts.items():
        words_by_source[source] += count * len(text.split())
    assert all(
        abs(words_by_source[source] - target) <= 44
        for source, target in TARGETS.items()
    )


def test_piece_texts_fill_equal_blocks_and_reconstruct_documents(spark):
    texts = [f"{generate_text(7 + 5 * n, n)}\n\t\x0bé\u00a0x " for n in range(12)] + [
        generate_text(30_000, 0)
    ]
    docs = create_documents(
        spark, [*texts, "", " ", None], source=[None] * 16, _cut=["stays"] * 16
    )
    two_epoch_config = MixConfig((1,), budget=2, max_epochs=2, block_words=10, shards=4)
    pieces_df = extract_piece_texts(select_blocks(docs, two_epoch_config))
    assert collect_sorted(pieces_df.select("_cut").distinct()) == [("stays",)]

    reconstructed, block_sizes = {}, Counter()
    fields = (
        "doc_id",
        "piece.epoch",
        "piece.start",
        "piece.block",
        "piece.shard",
        "text",
    )
    for doc_id, epoch, _, block, shard, text in collect_sorted(pieces_df, *fields):
        reconstructed[doc_id, epoch] = reconstructed.get((doc_id, epoch), "") + text
        block_sizes[block, epoch, shard] += len(text.encode().split())
    assert reconstructed == {
        (n, epoch): text for n, text in enumerate(texts) for epoch in (0, 1)
    }
    assert set(sorted(block_sizes.values())[2:]) == {10}
    assert (
        extract_piece_texts(
            select_blocks(docs.filter("false"), two_epoch_config)
        ).count()
        == 0
    )


def test_named_weights_exclude_unlisted_sources_and_count_duplicate_rows(spark):
    docs = create_documents(
        spark, ["a b c d"] * 11, doc_id=[None] * 11, source=["kept"] * 10 + ["other"]
    )
    selected_df = select_blocks(docs, MixConfig({"kept": 1}, budget=0.5, block_words=1))
    totals_df = selected_df.groupBy("source", "source_size").sum("taken")
    assert collect_sorted(totals_df) == [("kept", 40, 22), ("other", 4, 0)]
    with pytest.raises(ValueError, match="no weight to any source"):
        select_blocks(docs, MixConfig({"misspelt": 1}))


@pytest.mark.parametrize(
    "choices", [{"weights": ()}, {"weights": (-1,)}, {"weights": (1,), "shards": 0}]
)
def test_invalid_mix_config_raises(choices):
    with pytest.raises(ValueError):
        MixConfig(**choices)


def test_thousands_of_sources_each_meet_their_target(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('word ', 20 + id % 97) AS text", "string(id) AS source"
    )
    violations_df = select_blocks(docs, RECIPE).filter(
        "abs(taken - target) > 15 OR taken > 2 * size"
    )
    assert violations_df.count() == 0
