"""The toxic examples are synthetic texts with made-up insults inserted."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.kneser_ney import DISCOUNT, FORM_BITS, ModelPair, discount_counts
from tallymill.llm.ragged import tokenize_lexical
from tallymill.llm.toxicity import (
    count_ngrams,
    fit_toxicity_model,
    score_toxicity,
    build_ngram_contexts,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents,
    generate_words,
    generate_text,
    table,
)

INSULTS = ["grobnik", "flarg", "snivvet", "mud head"]


def text(seed, is_toxic):
    rng = random.Random(seed)
    words = generate_words(100, seed)
    for term in rng.choices(INSULTS, k=4) if is_toxic else ["mud", "head"]:
        words.insert(rng.randrange(100), term)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [text(i, label) for i, label in enumerate(labels)]
    # Near-duplicates of one toxic text must not cause its benign words to score as toxic.
    texts += [f"{texts[0]} pleasant garden party tonight {i}" for i in range(60)]
    labels_df = table(spark, doc_id=range(460), toxic=labels + [1] * 60)
    return fit_toxicity_model(create_documents(spark, texts), labels_df)


def collect_scores(spark, model, texts):
    return collect_by_doc_id(
        score_toxicity(create_documents(spark, texts), model), "score"
    )


def symbols(sentence):
    return build_ngram_contexts(tokenize_lexical(pa.array([sentence])), 1)[0]


def test_classifies_unseen_texts_accurately(spark, model):
    labels = [i % 4 == 0 for i in range(200)]
    scores = collect_scores(
        spark, model, [text(1000 + i, label) for i, label in enumerate(labels)]
    )
    assert (
        np.mean([(score >= 0.5) == label for score, label in zip(scores, labels)])
        >= 0.98
    )


def test_flags_toxic_phrases_but_not_their_words_or_duplicated_passages(spark, model):
    benign_text = generate_text(25, "plain")
    texts = [
        f"{benign_text} MUD head! " * 4,
        f"head {benign_text} mud. ka " * 4,
        "pleasant garden party",
    ]
    assert [score >= 0.5 for score in collect_scores(spark, model, texts)] == [
        True,
        False,
        False,
    ]


def test_rare_and_unseen_inflections_share_stem_counts(spark):
    def generate_inflected_text(seed, stem):
        return " ".join(
            f"{generate_text(25, (seed, part))} {stem}{seed}x{part}"
            for part in range(4)
        )

    labels = [int(i % 5 == 0) for i in range(100)]
    texts = [
        generate_inflected_text(i, "grobn" if label else "sweet")
        for i, label in enumerate(labels)
    ]
    labels_df = table(spark, doc_id=range(100), toxic=labels)
    model = fit_toxicity_model(create_documents(spark, texts), labels_df)
    eval_texts = [
        texts[0],
        generate_inflected_text(777, "grobn"),
        generate_inflected_text(777, "sweet"),
        generate_inflected_text(777, "grobl"),
    ]
    assert [score >= 0.5 for score in collect_scores(spark, model, eval_texts)] == [
        True,
        True,
        False,
        False,
    ]


def test_log_ratio_is_length_normalized_and_empty_texts_are_non_toxic(spark, model):
    toxic_text = text(5000, True)
    rows = collect_by_doc_id(
        score_toxicity(
            create_documents(spark, [toxic_text, f"{toxic_text} " * 500, "", None]),
            model,
        )
    )
    assert rows[1].log_ratio == pytest.approx(rows[0].log_ratio, rel=0.2)
    assert rows[2].log_ratio == rows[3].log_ratio == 0
    assert 0 <= rows[2].score == rows[3].score < 0.5


def test_next_word_probabilities_sum_to_one_for_both_classes(model):
    corpus = " ".join(text(i, i % 5 == 0) for i in range(400))
    corpus += " pleasant garden party tonight unseen " + " ".join(map(str, range(60)))
    unseen_forms = model.classes.stems.to_numpy().astype(np.uint64) << FORM_BITS
    vocabulary = np.unique(np.concatenate([symbols(corpus), unseen_forms]))
    for context in symbols("mud ka flarg unseen"):
        probabilities = np.exp(
            model.classes.log_probabilities(
                [vocabulary, np.full_like(vocabulary, context)]
            )
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1], abs=1e-4)


@pytest.mark.parametrize("min_count", [1, 2])
def test_both_models_match_standard_kneser_ney_without_discriminative_words(
    spark, min_count
):
    texts = ["a b c a b d a b", "b c a c c d"]
    sample_df = create_documents(spark, texts).selectExpr(
        "doc_id AS label", "doc_id AS draw", "text"
    )
    model_pair = ModelPair.from_counts(
        discount_counts(count_ngrams(sample_df, 3), 3, min_count).toArrow(), 3
    )

    def extract_trigrams(sentence):
        words = ["^", "^", *sentence.split()]
        return list(zip(words, words[1:], words[2:]))

    counts = {
        3: Counter(ngram for sentence in texts for ngram in extract_trigrams(sentence))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def get_discounted_count(ngram):
        count = counts[len(ngram)][ngram]
        return count - DISCOUNT if count >= (min_count if len(ngram) == 3 else 1) else 0

    def compute_probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        context_counts = {
            other: n
            for other, n in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        }
        backoff_prob = compute_probability(ngram[1:])
        total = sum(context_counts.values())
        return (
            (
                get_discounted_count(ngram)
                + (total - sum(map(get_discounted_count, context_counts)))
                * backoff_prob
            )
            / total
            if total
            else backoff_prob
        )

    eval_text = "a b c c new a b d"
    probabilities = np.exp(
        model_pair.log_probabilities(
            build_ngram_contexts(tokenize_lexical(pa.array([eval_text])), 3)
        )
    )
    for label in (0, 1):
        assert probabilities[:, label] == pytest.approx(
            list(map(compute_probability, extract_trigrams(eval_text))), rel=1e-5
        )


def build_reference_class_model(texts, labels, target_label):
    """Return a bigram probability function for one class, assuming each word is its own stem."""
    passages = {
        (label, tuple(["^", *words][: position + 2][-5:]), doc_id)
        for doc_id, (words, label) in enumerate(zip(map(str.split, texts), labels))
        for position in range(len(words))
    }
    occurrences = {
        n: [(passage[-n:], label, doc_id) for label, passage, doc_id in passages]
        for n in (1, 2)
    }
    pooled_counts = {2: Counter(ngram for ngram, _, _ in occurrences[2])}
    pooled_counts[1] = Counter(ngram[1:] for ngram in pooled_counts[2])

    def compute_class_stats(rows):
        counts = Counter(row[:2] for row in rows)
        totals = Counter(row[1] for row in rows)
        return counts, [(totals[label] + 1) / (len(rows) + 2) for label in (0, 1)]

    lifts = {(): 1}
    for n in (1, 2):
        (token_counts, token_priors), (doc_counts, doc_priors) = compute_class_stats(
            occurrences[n]
        ), compute_class_stats(set(occurrences[n]))
        for ngram in pooled_counts[n]:
            lifts[ngram], observed = lifts[ngram[1:]], [
                doc_counts[ngram, 0],
                doc_counts[ngram, 1],
            ]
            for candidate_label in (0, 1):
                weights = [
                    prior * (1 + (label == candidate_label))
                    for label, prior in enumerate(doc_priors)
                ]
                expected = [sum(observed) * weight / sum(weights) for weight in weights]
                g_statistic = 2 * sum(
                    obs * math.log(obs / exp)
                    for obs, exp in zip(observed, expected)
                    if obs
                )
                if (
                    observed[candidate_label] > expected[candidate_label]
                    and g_statistic > 9
                ):
                    class_count, prior = (
                        token_counts[ngram, target_label],
                        token_priors[target_label],
                    )
                    lifts[ngram] = (
                        (class_count + prior)
                        / (token_counts[ngram, 0] + token_counts[ngram, 1] + 1)
                        / prior
                    )

    def compute_probability(ngram):
        if len(ngram) == 1:
            unigram_lifts = [lifts[word] for word in pooled_counts[1]]
            backoff_prob = lifts.get(ngram, 1) / (
                sum(unigram_lifts) + sum(x for x in unigram_lifts if x != 1) + 1
            )
        else:
            backoff_prob = compute_probability(ngram[1:])
        context_counts = {
            g: n for g, n in pooled_counts[len(ngram)].items() if g[:-1] == ngram[:-1]
        }
        weighted_counts = {g: (n - 0.75) * lifts[g] for g, n in context_counts.items()}
        backoff_mass = 0.75 * len(context_counts)
        return (
            (weighted_counts.get(ngram, 0) + backoff_mass * backoff_prob)
            / (sum(weighted_counts.values()) + backoff_mass)
            if weighted_counts
            else backoff_prob
        )

    return compute_probability


def test_log_ratio_matches_reference_class_models(spark):
    labels = [int(i % 4 == 0) for i in range(120)]
    texts = [
        f"n{n} a {('kind', 'vile')[label]} {'xyz'[n % 3]}"
        for n, label in enumerate(labels)
    ]
    labels_df = table(spark, doc_id=range(120), toxic=labels)
    model = fit_toxicity_model(create_documents(spark, texts), labels_df, min_count=1)
    non_toxic_prob, toxic_prob = (
        build_reference_class_model(texts, labels, label) for label in (0, 1)
    )

    eval_texts = ["a vile x vile", "a kind y", "new vile n3 a", "x y z"]
    rows = collect_by_doc_id(score_toxicity(create_documents(spark, eval_texts), model))
    for row in rows:
        words = row.text.split()
        total_log_ratio = sum(
            math.log(toxic_prob(bigram) / non_toxic_prob(bigram))
            for bigram in zip(["^", *words], words)
        )
        assert row.log_ratio == pytest.approx(
            total_log_ratio / (len(words) + 10), abs=1e-5
        )
    assert [row.score > 0.5 for row in rows[:2]] == [True, False]


def test_duplicate_toxic_training_examples_do_not_affect_scores(spark):
    labels = [int(i % 2) for i in range(100)]
    docs_df = create_documents(
        spark, [text(i, label) for i, label in enumerate(labels)], toxic=labels
    )
    duplicates_df = docs_df.filter("doc_id = 1").selectExpr(
        "explode(sequence(100, 60000))", "text", "toxic"
    )
    baseline_model, model_with_duplicates = (
        fit_toxicity_model(df, df) for df in (docs_df, docs_df.union(duplicates_df))
    )
    eval_texts = [text(777, True), text(778, False)]
    assert collect_scores(spark, model_with_duplicates, eval_texts) == pytest.approx(
        collect_scores(spark, baseline_model, eval_texts)
    )


@pytest.mark.parametrize("marks", [[], [0, 0, None, 7]])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, marks):
    docs_df = create_documents(spark, [text(1, True), text(2, False), None, ""])
    labels_df = table(spark, doc_id=[0, None, 1, 1][: len(marks)], toxic=marks)
    (score,) = set(
        collect_by_doc_id(
            score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)), "score"
        )
    )
    assert 0 <= score < 0.5
