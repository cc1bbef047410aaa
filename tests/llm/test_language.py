import random
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallymill.llm import chains, language
from tallymill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tallymill.llm.ragged import lengths_to_offsets
from tests.llm.corpus import (
    MANY_PARTITIONS_CONF,
    SYLLABLES,
    collect_by_doc_id,
    create_documents,
    generate_text,
)
from tests.support.checks import configured

LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = LANGUAGES * 30
    texts = [generate_text(80, seed, lang) for seed, lang in enumerate(languages)]
    return create_documents(
        spark, [*texts, "123", None, "kaki"], lang=[*languages, "digits", "none", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    potentials = rng.random((6, 3))
    transitions = rng.random((3, 3))
    state_weights = np.zeros((6, 3))
    transition_weights = np.zeros((3, 3))
    for path in product(range(3), repeat=6):
        weight = (
            potentials[range(6), path].prod() * transitions[path[:-1], path[1:]].prod()
        )
        state_weights[range(6), path] += weight
        np.add.at(transition_weights, (path[:-1], path[1:]), weight)
    normalizer = state_weights[0].sum()

    marginals, transition_counts = chains.expected_counts(
        potentials[:, :, None], transitions
    )
    assert marginals[:, :, 0] == pytest.approx(state_weights / normalizer)
    assert transition_counts == pytest.approx(transition_weights / normalizer)


def test_segmenting_long_chains_preserves_marginals():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([0, 1, 63, 64, 65, 0, 128, 500])
    potentials = 1 + rng.random((offsets[-1], 3))
    transitions = rng.random((3, 3)) + 200 * np.eye(3)
    expected = [
        chains.expected_counts(potentials[start:end, :, None], transitions)[0][:, :, 0]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert chains.compute_marginals(potentials, offsets, transitions) == pytest.approx(
        np.concatenate(expected)
    )


@pytest.mark.parametrize("size", [1, 64, 100])
def test_blockwise_marginals_are_exact_for_slow_mixing_chains(size):
    rng = np.random.default_rng(2)
    offsets = lengths_to_offsets([0, 100, 3, 0, 330])
    potentials = np.ones((433, 5))
    transitions = rng.random((5, 5)) + 1e4 * np.eye(5)
    potentials[::150] += 50 * rng.random((3, 5))
    expected = [
        chains.expected_counts(potentials[start:end, :, None], transitions)[0][:, :, 0]
        for start, end in zip(offsets, offsets[1:])
    ]
    blocks = chains.iter_block_marginals(
        lambda start, end: potentials[start:end].copy(), offsets, transitions, size
    )
    block_marginals = np.vstack([marginals for _, marginals in blocks])
    for actual in (
        block_marginals,
        chains.compute_marginals(potentials, offsets, transitions),
    ):
        assert actual == pytest.approx(np.concatenate(expected), rel=1e-9)


def reference_features(word, model):
    """Return feature indices for a word's n-grams, prefixes, suffixes and lexicon matches."""

    def hash_feature(ngram, kind):
        value = 0
        for symbol in [*map(ord, ngram), kind]:
            value = (value + 0x9E3779B97F4A7C15) % 2**64
            value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
            value = value ^ value >> 31 ^ symbol
        return value % 2**17

    lengths = range(1, min(len(word), 4) + 1)
    word_hash = xxhash.xxh3_64_intdigest(word.encode())
    return [
        *(
            hash_feature(word[pos : pos + n], 0)
            for n in lengths[:3]
            for pos in range(len(word) - n + 1)
        ),
        *(hash_feature(word[:n], 1) for n in lengths),
        *(hash_feature(word[-n:], 2) for n in lengths),
        *(
            2**17 + n
            for n, lexicon in enumerate(model.lexicons)
            if word_hash in lexicon.tolist()
        ),
    ]


@pytest.mark.parametrize("cells", [7, 2_000_000])
def test_predictions_match_brute_force_enumeration(model, monkeypatch, cells):
    monkeypatch.setattr(language, "_BLOCK_CELLS", cells)
    monkeypatch.setattr(language, "_SUMMED_CELLS", cells)
    texts = ["x", "kaki q urschung", "e elion b ö zz mo ne", "a b c d"]
    for text, prediction in zip(texts, model.label(pa.array(texts)).to_pylist()):
        emissions = [
            model.weights[reference_features(word, model)].sum(axis=0)
            for word in text.split()
        ]
        label_weights = np.zeros(3)
        for path in product(range(3), repeat=len(emissions)):
            score = sum(
                float(word_scores[label]) for word_scores, label in zip(emissions, path)
            )
            score += sum(
                model.transitions[transition] for transition in zip(path, path[1:])
            )
            label_weights += np.exp(score) * np.bincount(path, minlength=3)
        assert prediction["lang_pred"] == LANGUAGES[label_weights.argmax()]
        assert prediction["score"] == pytest.approx(
            label_weights.max() / label_weights.sum(), rel=1e-5
        )


def test_model_classifies_100_languages(spark):
    def generate_language_text(lang_id, seed):
        syllable_rng = random.Random(lang_id)
        text_rng = random.Random(f"{lang_id} {seed}")
        syllables = [
            "".join(syllable_rng.choices(string.ascii_lowercase, k=2)) for _ in range(8)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(60))

    labels = [f"l{lang_id}" for lang_id in range(100)]
    train_df = create_documents(
        spark,
        [generate_language_text(lang_id, "taught") for lang_id in range(100)],
        lang=labels,
    )
    test_df = create_documents(
        spark, [generate_language_text(lang_id, "asked") for lang_id in range(100)]
    )
    multilingual_model = fit_language_model(train_df, steps_per_language=1)
    assert (
        collect_by_doc_id(identify_languages(test_df, multilingual_model), "lang_pred")
        == labels
    )


def test_duplicate_training_texts_do_not_change_weights(spark, labelled, model):
    duplicates_df = (
        labelled.filter("doc_id = 0")
        .selectExpr("*", "explode(sequence(1, 40000))")
        .drop("col")
    )
    assert np.array_equal(
        fit_language_model(labelled.union(duplicates_df)).weights, model.weights
    )


def test_identifies_language_of_unseen_short_texts(spark, model):
    expected = LANGUAGES * 50
    texts = [
        generate_text(4, 1000 + seed, lang).upper()
        for seed, lang in enumerate(expected)
    ]
    assert model.languages == tuple(LANGUAGES)
    assert (
        collect_by_doc_id(
            identify_languages(create_documents(spark, texts), model), "lang_pred"
        )
        == expected
    )


def test_detects_exact_language_boundaries_and_labels_unknown_words_from_context(
    spark, model
):
    text = f"{generate_text(30, 1, 'el')} xxx, {generate_text(29, 2, 'el')}. {generate_text(25, 3, 'ur')} {generate_text(15, 4)}"
    (prediction,) = identify_languages(create_documents(spark, [text]), model).collect()
    assert list(map(tuple, prediction.lang_runs)) == [
        ("el", 0, 60),
        ("ur", 60, 85),
        ("ka", 85, 100),
    ]
    assert (prediction.lang_pred, prediction.score) == (
        "el",
        pytest.approx(0.6, abs=0.01),
    )
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text(20_000, 1, 'el')} {generate_text(30_000, 2, 'ur')}"
    (prediction,) = identify_languages(create_documents(spark, [text]), model).collect()
    assert (prediction.lang_pred, prediction.score) == (
        "ur",
        pytest.approx(0.6, abs=0.01),
    )


def test_texts_without_letters_are_undetermined_and_dropped_along_with_mixed_texts(
    spark, model
):
    mixed_text = f"{generate_text(20, 1, 'el')} {generate_text(20, 2, 'ur')}"
    docs = create_documents(
        spark,
        [None, "", "12 ́!", mixed_text, generate_text(9, 3), generate_text(9, 4, "ur")],
    )
    predictions = collect_by_doc_id(identify_languages(docs, model))
    assert [(row.lang_pred, row.score, row.lang_runs) for row in predictions[:3]] == [
        ("und", 0, [])
    ] * 3
    assert collect_by_doc_id(filter_by_language(docs, model), "doc_id") == [4, 5]
    assert collect_by_doc_id(
        filter_by_language(docs, model, languages=("ur",)), "doc_id"
    ) == [5]


@pytest.mark.parametrize(("label", "expected"), [(None, ("und", 0)), ("ka", ("ka", 1))])
def test_model_with_at_most_one_language_keeps_all_texts_with_letters(
    spark, label, expected
):
    docs = create_documents(spark, ["kaki", "42"], lang=[label, None])
    model = fit_language_model(docs)
    prediction = collect_by_doc_id(identify_languages(docs, model))[0]
    assert (prediction.lang_pred, prediction.score) == expected
    assert collect_by_doc_id(filter_by_language(docs, model), "doc_id") == [0]


def test_training_does_not_depend_on_partitioning(spark, labelled, model):
    with configured(spark, MANY_PARTITIONS_CONF):
        assert np.array_equal(
            fit_language_model(labelled.repartition(7)).weights, model.weights
        )
