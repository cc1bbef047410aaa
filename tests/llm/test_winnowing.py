import random
from functools import reduce

import pytest
import regex
import xxhash
from pyspark.sql.functions import col, struct

from tallymill.llm import winnowing
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents,
    generate_words,
    generate_text,
    table,
)
from tests.support.checks import get_physical_plan


def collect_fingerprints(spark, texts, **options):
    fingerprints = collect_by_doc_id(
        winnowing.fingerprint_documents(create_documents(spark, texts), **options),
        "fingerprint",
    )
    return [list(map(tuple, fingerprint)) for fingerprint in fingerprints]


def reference_fingerprint(words, gram, window):
    """Naive winnowing: hash each k-gram without a rolling hash and scan each window in full."""

    def update_hash(acc, token_hash):
        return (acc << 1 | acc >> 63) % 2**64 ^ token_hash

    token_hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
    token_hashes += [0] * (gram - len(token_hashes))
    hashes = [
        reduce(update_hash, token_hashes[i : i + gram])
        for i in range(len(token_hashes) - gram + 1)
    ]
    hashes = [value - 2**64 * (value >> 63) for value in hashes]
    windows = (
        range(len(hashes))[i : i + window]
        for i in range(max(len(hashes) - window + 1, 1))
    )
    selected = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(selected)] if words else []


@pytest.mark.parametrize(("gram", "window"), [(4, 8), (1, 5), (3, 1), (20, 11)])
def test_fingerprints_match_reference_implementation(spark, gram, window):
    rng = random.Random(2)
    texts = [generate_words(length, length) for length in [*range(45), 30_000]]
    texts += [rng.choices("ab", k=60) for _ in range(20)]
    actual = collect_fingerprints(
        spark, [" ".join(words) for words in texts], gram=gram, window=window
    )
    assert actual == [reference_fingerprint(words, gram, window) for words in texts]


def test_ties_select_rightmost_gram(spark):
    (fingerprint,) = collect_fingerprints(spark, ["same " * 14])
    assert [position for position, _ in fingerprint] == [7, 8, 9, 10]


def test_shared_eleven_word_passage_guarantees_common_hash_at_same_offset(spark):
    texts = []
    for shift in range(60):
        passage = generate_text(11, shift, "el")
        texts += [
            f"{generate_text(9, shift)} {passage} ka",
            f"{generate_text(shift, 1, 'ur')} {passage.upper()}, ur",
        ]
    fingerprints = collect_fingerprints(spark, texts)
    for shift, (left, right) in enumerate(zip(fingerprints[::2], fingerprints[1::2])):
        assert {(pos - 9, value) for pos, value in left} & {
            (pos - shift, value) for pos, value in right
        }


def test_similarity_reflects_overlap_without_python_udfs(spark):
    first, second, third = (generate_text(900, seed) for seed in range(3))
    pairs_df = table(
        spark,
        doc_id=range(5),
        one=[first, f"{first} {second}", first, None, ""],
        other=[first.upper(), f"{first} {third}", second, "?!", first],
    )
    similarity = winnowing.fingerprint_similarity(
        winnowing.winnow(col("one")), winnowing.winnow(col("other"))
    )
    scored_df = pairs_df.withColumn("alike", similarity)
    assert collect_by_doc_id(scored_df, "alike") == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        1,
        0,
    ]
    assert "Python" not in get_physical_plan(scored_df)


def test_supports_character_tokenization(spark):
    spaced, unspaced = collect_fingerprints(
        spark, ["a b c d e f g", "abc,defg"], token=winnowing.CHARACTER_PATTERN
    )
    assert spaced == unspaced == reference_fingerprint("abcdefg", 4, 8)


def test_unspaced_scripts_and_symbols_are_tokenized_per_character(spark):
    (fingerprint,) = collect_fingerprints(
        spark, ["Naïve2语言,かな ไทย😀€ (x)"], gram=1, window=1
    )
    assert fingerprint == reference_fingerprint(
        ["naïve2", *"语言かなไทย😀€", "x"], 1, 1
    )


def test_edited_copy_scores_higher_than_unrelated_text_across_text_types(spark):
    rng = random.Random(6)
    han = [chr(0x4E00 + n) for n in range(2000)]
    punctuation = "!?.,;:()[]{}-_/"
    cases = [
        (han, 3000),
        (han, 243),
        (han, 18),
        ("+<=>|~€😀→", 350),
        (punctuation, 350),
        ("acgt", 30),
    ]
    texts = [
        ["".join(rng.choices(alphabet, k=count)) for _ in range(2)]
        for alphabet, count in cases
    ]
    texts += [
        [generate_text(count, 1), generate_text(count, 2, "ur")]
        for count in (3, 9, 20, 300)
    ]
    pairs = [
        (text, text[: len(text) * 2 // 3] + other[: len(text) // 3])
        for text, other in texts
    ]
    pairs += [*map(tuple, texts), *((text, "") for text, _ in texts), (None, " ")]

    def reference_similarity(text_a, text_b):
        tokenized = [
            regex.findall(r"[\p{Han}\p{S}]|\w+", text or "")
            for text in (text_a, text_b)
        ]
        coarse = [reference_fingerprint(tokens, 4, 8) for tokens in tokenized]
        fine = [
            reference_fingerprint("".join((text or "").split()), 3, 2)
            for text in (text_a, text_b)
        ]
        use_fine = all(fine) and max(map(len, coarse)) <= 8 or not any(coarse)
        left, right = (
            {value for _, value in fingerprint}
            for fingerprint in (fine if use_fine else coarse)
        )
        return len(left & right) / len(left | right) if left | right else 1

    pairs_df = table(
        spark, doc_id=range(len(pairs)), **dict(zip(("one", "other"), zip(*pairs)))
    )
    for side in ("one", "other"):
        pairs_df = winnowing.fingerprint_documents(pairs_df, side)
        pairs_df = pairs_df.withColumn(side, struct("fingerprint", "fine_marks"))
    similarity = winnowing.document_similarity(col("one"), col("other"))
    scores = collect_by_doc_id(pairs_df.withColumn("alike", similarity), "alike")
    assert scores == pytest.approx([reference_similarity(*pair) for pair in pairs])

    edited = scores[:10]
    unrelated = scores[10:20]
    empty = scores[20:30]
    assert edited[0] == pytest.approx(0.5, abs=0.05)
    assert all(score > max(baseline, 0.3) for score, baseline in zip(edited, unrelated))
    assert (empty, scores[30]) == ([0] * 10, 1)
