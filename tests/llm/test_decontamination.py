import math
import random
from collections import Counter

import numpy as np
import pytest

from tallymill.llm.bm25 import Bm25Index, CollectionStats
from tallymill.llm.decontamination import drop_contaminated, find_leaks, split_answers
from tallymill.llm.ragged import lengths_to_offsets
from tallymill.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    MANY_PARTITIONS_CONF,
    collect_by_doc_id,
    create_documents,
    generate_words,
    generate_text,
    table,
)
from tests.support.checks import configured, collect_sorted

QUESTIONS = [
    generate_words(20 + item_id % 25, f"question {item_id}") for item_id in range(60)
]
ANSWERS = [
    generate_words(item_id % 7, f"answer {item_id}", "el") for item_id in range(60)
]


@pytest.fixture(scope="module")
def items(spark):
    questions, answers = (
        [" ".join(words) for words in part] for part in (QUESTIONS, ANSWERS)
    )
    return table(spark, item_id=range(60), question=questions, answer=answers)


def find_leaked_item_ids(spark, texts, items, **options):
    leaks_by_doc = collect_by_doc_id(
        find_leaks(create_documents(spark, texts), items, **options), "leaks"
    )
    return [[leak.item_id for leak in leaks] for leaks in leaks_by_doc]


def build_bm25_index(item_terms, run_words):
    lengths = list(map(len, item_terms))
    doc_freqs = np.bincount([term for terms in item_terms for term in set(terms)])
    stats = CollectionStats(len(item_terms), np.mean(lengths), doc_freqs)
    return Bm25Index.build(
        np.concatenate(item_terms), lengths_to_offsets(lengths), run_words, stats
    )


def test_wand_search_matches_exhaustive_scoring():
    rng = np.random.default_rng(0)
    lengths = rng.integers(2, 30, size=70)
    all_terms = np.unique(rng.zipf(1.3, lengths.sum()) % 300, return_inverse=True)[1]
    item_terms = [
        terms.tolist() for terms in np.split(all_terms, np.cumsum(lengths)[:-1])
    ]
    queries = np.where(
        rng.random((400, 16)) < 0.2, -1, rng.choice(all_terms, (400, 16))
    )
    doc_freqs = Counter(term for terms in item_terms for term in set(terms))

    def bm25(query, terms):
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / lengths.mean())
        return sum(
            math.log(1 + (70 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (2.2 * terms.count(term) / (terms.count(term) + length_norm))
            for term in set(query) & set(terms)
        )

    expected = {}
    for item, terms in enumerate(item_terms):
        threshold = min(
            bm25(terms[start : start + 5], terms)
            for start in range(max(len(terms) - 4, 1))
        )
        for query_id, query in enumerate(queries.tolist()):
            if (score := bm25(query, terms)) >= threshold * (1 - 1e-9):
                expected[query_id, item] = score
    query, item, score = build_bm25_index(item_terms, 5).search(queries)
    assert 100 < len(expected) == len(query) < 400 * 70 / 2
    assert dict(zip(zip(query.tolist(), item.tolist()), score)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("max_index_bytes", [8_000_000, 5_000])
def test_detects_13_grams_at_any_offset_but_not_12_grams(spark, items, max_index_bytes):
    def make_text_with_ngram(item_id, length):
        ngram = QUESTIONS[item_id][item_id % 5 :][:length]
        return f"{generate_text(item_id, item_id, 'ur')} {', '.join(ngram).upper()}! {generate_text(item_id % 3, 0, 'ur')}"

    long_item_ids = [item_id for item_id in range(60) if len(QUESTIONS[item_id]) > 20]
    texts = [make_text_with_ngram(item_id, 13) for item_id in range(60)] + [
        make_text_with_ngram(item_id, 12) for item_id in long_item_ids
    ]
    leaked_ids = find_leaked_item_ids(
        spark, texts, items, max_index_bytes=max_index_bytes
    )
    assert leaked_ids == [[item_id] for item_id in range(60)] + [[]] * len(
        long_item_ids
    )


def test_term_in_every_item_selects_no_blocks_but_contributes_to_score():
    item_terms = [
        [0, *range(1 + 9 * item_id, 10 + 9 * item_id)] for item_id in range(200)
    ]
    index = build_bm25_index(item_terms, 5)
    assert index.term_openings[1] == 0
    query_ids, item_ids, scores = index.search(
        np.array([item_terms[7], [-1, *item_terms[7][1:]]])
    )
    assert (query_ids.tolist(), item_ids.tolist()) == ([0, 1], [7, 7])
    assert scores[0] > scores[1]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_sharded_index_matches_single_index_without_copying_corpus(
    spark, items, tmp_path, broadcast_bytes
):
    all_questions = " ".join(" ".join(question) for question in QUESTIONS)
    texts = [
        all_questions,
        all_questions,
        all_questions,
        " ".join(QUESTIONS[9]),
        generate_text(99, 0),
        "",
        None,
    ]
    doc_ids = [1, 1, None, 2, 2, 3, 4]
    corpus_path = str(tmp_path / "corpus")
    create_documents(spark, texts, doc_id=doc_ids, _digest=["x"] * 7).write.parquet(
        corpus_path
    )
    docs = spark.read.parquet(corpus_path)
    exact_fields = ("item_id", "question_overlap", "answer_overlap", "shares_run")
    columns = [*docs.columns, *(f"leaks.{name}" for name in exact_fields)]
    columns.append("transform(leaks.bm25, score -> round(score, 8))")
    with configured(spark, MANY_PARTITIONS_CONF | {BROADCAST_SETTING: broadcast_bytes}):
        result_df = find_leaks(docs, items, max_index_bytes=5_000)
        assert (
            collect_sorted(result_df, "size(leaks)")
            == [(0,)] * 3 + [(1,)] + [(60,)] * 3
        )
        assert collect_sorted(result_df, *columns) == collect_sorted(
            find_leaks(docs, items), *columns
        )
    assert set(docs.inputFiles()) <= set(result_df.inputFiles())


def test_edited_question_is_flagged_only_with_its_answer(spark, items):
    edited_question = " ".join(
        "xx" if pos % 9 == 8 else word for pos, word in enumerate(QUESTIONS[16])
    )
    texts = [
        f"{edited_question} so: {' '.join(ANSWERS[16])}",
        f"{edited_question} so: no idea",
    ]
    (leak,), question_only_leaks = collect_by_doc_id(
        find_leaks(create_documents(spark, texts), items), "leaks"
    )
    assert (leak.item_id, leak.answer_overlap, leak.shares_run) == (16, 1, False)
    assert leak.question_overlap == pytest.approx(32 / 36)
    assert question_only_leaks == []


@pytest.mark.parametrize("lengths", [range(6, 14), range(14, 30), range(30, 70, 3)])
def test_recall_on_edited_copies_is_close_to_brute_force(spark, lengths):
    rng = random.Random(lengths.start)
    questions = [
        generate_words(length, f"{n} {length}") for length in lengths for n in range(12)
    ]
    texts = []
    for i, words in enumerate(map(list, questions)):
        for _ in range(1 + rng.randrange(len(words) // 8 + 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["xx"]
        texts.append([*generate_words(i % 26, i, "ur"), *words, "ur"])

    def has_leaked(question, text):
        ngrams = {tuple(text[pos : pos + 4]) for pos in range(len(text))}
        match_starts = [
            pos
            for pos in range(len(question) - 3)
            if tuple(question[pos : pos + 4]) in ngrams
        ]
        return (
            len({pos + k for pos in match_starts for k in range(4)}) / len(question)
            >= 0.6
        )

    expected_pairs = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, words in enumerate(questions)
        if has_leaked(words, text)
    }
    num_items = len(questions)
    question_texts = list(map(" ".join, questions))
    items = table(
        spark,
        item_id=range(num_items),
        question=question_texts,
        answer=[None] * num_items,
    )
    leaked_ids = find_leaked_item_ids(spark, list(map(" ".join, texts)), items)
    assert len(expected_pairs) > num_items / 2
    assert sum(
        item_id in leaked_ids[doc_id] for doc_id, item_id in expected_pairs
    ) >= 0.98 * len(expected_pairs)


def test_keeps_docs_with_shared_vocabulary_and_drops_long_doc_with_leak(spark, items):
    texts = [generate_text(300, seed) for seed in range(40)] + [
        " ".join(sorted(QUESTIONS[3])),
        "",
        None,
    ]
    texts.append(
        f"{generate_text(100_000, 'long')} {' '.join(QUESTIONS[7] + QUESTIONS[2])}"
    )
    assert find_leaked_item_ids(spark, texts, items)[-1] == [2, 7]
    assert collect_by_doc_id(
        drop_contaminated(create_documents(spark, texts), items), "doc_id"
    ) == list(range(43))


def test_handles_duplicate_null_and_short_items_and_empty_benchmark(spark):
    short_text = "just these five short words"
    normal_text = generate_text(30, 1)
    edge_case_items = table(
        spark,
        item_id=[1, 1, 2, None, 3, 4, 5],
        question=[normal_text, normal_text, normal_text, short_text, None, "yes", None],
        answer=[None, None, "", None, None, None, short_text],
    )
    assert find_leaked_item_ids(
        spark, [normal_text, f"yes {short_text}", "Yes!"], edge_case_items
    ) == [[1, 2], [None, 5], [4]]
    assert find_leaked_item_ids(
        spark, [normal_text], edge_case_items.filter("false")
    ) == [[]]


def test_split_answers_uses_last_line_of_multiline_text(spark):
    benchmark = table(spark, item_id=[1, 2, 3], text=["a\nb\nc\n", "one line", None])
    assert collect_sorted(split_answers(benchmark)) == [
        (1, "a\nb", "c"),
        (2, "one line", None),
        (3, "", None),
    ]
