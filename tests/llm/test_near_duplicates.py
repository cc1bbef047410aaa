import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import hyperminhash, near_duplicates
from tallymill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    MANY_PARTITIONS_CONF,
    collect_by_doc_id,
    create_documents,
    generate_words,
    generate_text,
)
from tests.support.checks import configured, collect_sorted

SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def brute_force_components(texts, similarity):
    """Return each text's distinct shingle count and the lowest index in its connected component."""
    width = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and intersection_size >= threshold * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            min_id, max_id = sorted((components[left], components[right]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (len(shingles), component)
        for shingles, component in zip(shingle_sets, components)
    ]


def collect_components(spark, texts, similarity):
    rows = collect_by_doc_id(
        find_near_duplicate_groups(create_documents(spark, texts), similarity)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return [(row.n_shingles, row.component_id) for row in rows]


def generate_edit_chains():
    """Generate chained edits above and below the threshold, plus texts sharing only a passage."""
    rng, texts = random.Random(7), []
    for seed, length in enumerate([8, 20, 45, 60, 120, 200]):
        variants = [generate_words(length, seed)]
        for edit in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = [f"edit{edit % 9}"]
            variants.append(words)
        texts += [" ".join(words) for words in variants[1:]]
    texts += [
        f"{generate_text(100, 'passage')} {generate_text(i % 30, i)}" for i in range(90)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "ONE\t",
        "É",
        "é",
        "one one",
        "one one one",
        "one " * 9,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [SIMILARITY, Similarity()])
def test_components_match_all_pairs_comparison(spark, monkeypatch, similarity):
    texts = generate_edit_chains()
    if similarity is SIMILARITY:
        monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_KEYS", 0)
    with configured(spark, MANY_PARTITIONS_CONF if similarity is SIMILARITY else {}):
        assert collect_components(spark, texts, similarity) == brute_force_components(
            texts, similarity
        )


def test_links_pair_at_threshold_but_not_just_below(spark):
    def make_text(num_shingles, prefix):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    texts = [
        make_text(100, "a"),
        make_text(85, "a"),
        make_text(100, "b"),
        make_text(84, "b"),
    ]
    assert collect_components(spark, texts, SIMILARITY) == [
        (100, 0),
        (85, 0),
        (100, 2),
        (84, 3),
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs compared in each pass."""
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(candidates, similarity, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(candidates, similarity, pairs)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return pair_counts


def replace_word(words, pos, replacement):
    return " ".join([*words[:pos], replacement, *words[pos + 1 :]])


def test_comparison_count_is_linear_for_large_clusters(spark, compared):
    base_words = generate_words(150, "base")
    similar_texts = [replace_word(base_words, n % 150, f"edit{n}") for n in range(700)]
    shared_passage_texts = [
        f"{generate_text(80, 'passage')} {generate_text(25, n)}" for n in range(700)
    ]
    components = [
        component
        for _, component in collect_components(
            spark,
            similar_texts + shared_passage_texts + [similar_texts[3]] * 700,
            SIMILARITY,
        )
    ]
    assert components == [0] * 700 + list(range(700, 1400)) + [0] * 700
    assert sum(compared) < 10 * 1400


def test_large_transitively_linked_cluster_avoids_all_pairs_comparison(spark, compared):
    """Two texts are directly linked only if their edits are at the same or adjacent positions."""
    base_words = [f"word{pos}" for pos in range(60)]
    texts = [replace_word(base_words, 2 + n % 56, f"edit{n}") for n in range(2000)]
    assert {
        component for _, component in collect_components(spark, texts, SIMILARITY)
    } == {0}
    assert sum(compared) < 25 * 2000


def test_finds_all_sparse_matches_among_pairs_just_below_threshold(spark):
    base_words = [f"word{pos}" for pos in range(120)]
    texts = []
    for i in range(120):
        first_pos, second_pos = random.Random(i).sample(range(2, 118), 2)
        texts.append(
            replace_word(
                replace_word(base_words, first_pos, f"a{i}").split(),
                second_pos,
                f"b{i}",
            )
        )
    expected = brute_force_components(texts, Similarity(3, 0.86))
    assert 20 < len({component for _, component in expected}) < 120
    assert collect_components(spark, texts, Similarity(3, 0.86)) == expected


def generate_templated_texts(count):
    """Generate texts where every fifth word has two variants, with a pair just above 0.85 Jaccard per 100 texts."""
    rng, texts = random.Random(3), []
    for i in range(count):
        if i % 100 == 99:
            for slot in rng.sample(range(40), 5):
                has_suffix[slot] = not has_suffix[slot]
        else:
            has_suffix = rng.choices([False, True], k=40)
        texts.append(
            " ".join(
                f"w{n}{'x' * (n % 5 == 2 and has_suffix[n // 5])}" for n in range(200)
            )
        )
    return texts


def test_templated_texts_avoid_all_pairs_comparison(spark, compared):
    texts = generate_templated_texts(1600)
    assert collect_components(spark, texts[:400], SIMILARITY) == brute_force_components(
        texts[:400], SIMILARITY
    )
    subset_comparisons = sum(compared)
    components = [
        component for _, component in collect_components(spark, texts, SIMILARITY)
    ]
    assert components[99::100] == components[98::100]
    full_comparisons = sum(compared) - subset_comparisons
    assert full_comparisons < min(6 * subset_comparisons, 0.08 * 1600**2 / 2), (
        subset_comparisons,
        full_comparisons,
        compared,
    )


def test_groups_very_long_single_word_texts(spark):
    texts = ["x" * 300_000, "😀a" * 20_000, "X" * 300_000]
    assert collect_components(spark, texts, SIMILARITY) == [(1, 0), (1, 1), (1, 0)]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    base_text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    texts = [
        base_text,
        base_text + " more",
        base_text,
        other_text,
        other_text,
        generate_text(50, 3),
        "",
        "",
        None,
    ]
    doc_ids = [None, 9, 5, None, None, 5, 7, 7, 8]
    docs = create_documents(spark, texts, doc_id=doc_ids, source=list("abcddefgh"))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(
        deduplicated_df.filter("doc_id IS DISTINCT FROM 7"), "doc_id", "source"
    ) == [
        (5, "c"),
        (5, "e"),
        (8, "h"),
        (None, "d"),
    ]
    assert deduplicated_df.filter("doc_id = 7").count() == 1


@pytest.mark.parametrize(("size", "shared"), [(40, 30), (3000, 2000), (3000, 0)])
def test_jaccard_estimates_are_unbiased(size, shared):
    def build_sketches(offset):
        texts = [" ".join(f"{n}-{w + offset}" for w in range(size)) for n in range(150)]
        sketches = hyperminhash.sketch(1, 8, pa.array(texts))
        return sketches.field("registers"), sketches.field("n_shingles")

    estimates = hyperminhash.estimate(
        *build_sketches(0), *build_sketches(size - shared)
    ).field("jaccard")
    tolerance = 0.01 if shared else 2e-4
    assert np.mean(estimates.to_numpy()) == pytest.approx(
        shared / (2 * size - shared), abs=tolerance
    )
    assert shared or min(estimates.to_pylist()) < 0


def test_register_encodes_leading_zeros_and_mantissa_of_bucket_min_hash():
    texts = pa.array([generate_text(400, 1)])
    expected = [0] * hyperminhash.NUM_BUCKETS
    for shingle_hash in sorted(
        hyperminhash.shingle_hashes(texts, 3)[0].tolist(), reverse=True
    ):
        bits = f"{shingle_hash:064b}"
        first_set_bit = bits.index("1", 8)
        expected[int(bits[:8], 2)] = (first_set_bit - 7) << 10 | int(
            bits[first_set_bit + 1 :][:10], 2
        )
    registers = hyperminhash.sketch(3, 8, texts).field("registers")[0].as_py()
    assert np.frombuffer(registers, "<u2").tolist() == expected
