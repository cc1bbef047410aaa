"""All texts in this module, including the low-quality ones, are synthetic."""

import base64
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken

from tallymill.llm.quality import (
    VOCABULARIES,
    apply_quality_rules,
    fit_quality_bounds,
    compute_text_metrics,
)
from tallymill.session import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents,
    generate_words,
    generate_text,
)
from tests.support.checks import collect_sorted

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \r\n",
        "#é|\t",
        "\xa0",
        "😀\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments[: 3 + n % 8], k=n % 90)) for n in range(400)]
    texts += [
        None,
        "a b c d e",
        "a b c d e",
        "a a a a a",
        "a a a a a a",
        generate_text(30_000, 1) * 2,
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = collect_by_doc_id(
        compute_text_metrics(create_documents(spark, texts)).select(
            *metric_columns, "doc_id"
        )
    )
    assert [row[:5] for row in rows] == list(map(plain_counts, texts))


def test_fertility_metrics_match_per_word_reference_tokenization(spark):
    model_file, ranks_file = (
        Path(os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES
    )
    sp_tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    entries = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    byte_tokenizer = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    reference_tokenizers = [
        (sp_tokenizer.encode, sp_tokenizer.is_byte),
        (
            lambda word: byte_tokenizer.encode(f" {word}"),
            lambda token: "�" in byte_tokenizer.decode([token]),
        ),
    ]
    expected_scripts = {
        f"It's 2,500 <s> {generate_text(300, 1, 'ur')}": "Latin",
        "«Привет», мир OK": "Cyrillic",
        "龘靐 语言模型 x": "Han",
        "ᚠᚢᚦ 😀😀": "Other",
        "12 ### \x00": "None",
    }
    rows = collect_by_doc_id(
        compute_text_metrics(create_documents(spark, [*expected_scripts, None]))
    )
    assert [tuple(metrics)[1:] for metrics in rows.pop().fertility] == [
        (0, 0, 0, 0)
    ] * 2
    for row in rows:
        assert row.script == expected_scripts[row.text]
        for metrics, (encode, is_fallback) in zip(
            row.fertility, reference_tokenizers, strict=True
        ):
            tokens = [token for word in split_words(row.text) for token in encode(word)]
            probabilities = [count / len(tokens) for count in Counter(tokens).values()]
            assert metrics[1:] == pytest.approx(
                (
                    len(tokens),
                    len("".join(split_words(row.text))) / len(tokens),
                    sum(map(is_fallback, tokens)) / len(tokens),
                    -sum(p * math.log2(p) for p in probabilities),
                )
            )


WORDS = generate_words(130, "junk")
LOW_QUALITY_TEXTS = {
    "token_entropy": " | ".join(WORDS[:110]),
    "chars_per_token": " ".join(
        random.Random(n).randbytes(3).hex() + "k" for n in range(55)
    ),
    "fallback_share": " ".join(
        w + "\U000f0a11" * (n % 5 == 0) for n, w in enumerate(WORDS[:110])
    ),
}


@pytest.fixture(scope="module")
def measured(spark):
    languages = ["ka"] * 150 + ["ur"] * 100
    texts = [
        generate_text(150, seed, language) for seed, language in enumerate(languages)
    ]
    texts += [
        *LOW_QUALITY_TEXTS.values(),
        " ".join(map(str, range(99))),
        "too short",
        generate_text(10, 1) * 9,
    ]
    texts += [
        generate_text(150, "other"),
        generate_text(150, "unlabelled"),
        " ".join("的一是不了人我在有他这中大来上"),
    ]
    languages += ["ka"] * 6 + ["rare", None, "zh"]
    return materialize(
        compute_text_metrics(create_documents(spark, texts, lang=languages)), "measured"
    )


def test_rejects_low_quality_text_and_keeps_prose_in_any_language(measured):
    rows = collect_by_doc_id(
        apply_quality_rules(measured, fit_quality_bounds(measured))
    )
    assert [row.kept for row in rows] == [True] * 250 + [False] * 6 + [True] * 3
    for row, metric in zip(rows[250:], LOW_QUALITY_TEXTS):
        assert f"{VOCABULARIES[0]} {metric}" in row.reasons
    assert [(row.base_failed, row.reasons) for row in rows[253:256]] == [
        (False, ["no letters"]),
        (True, ["base rules"]),
        (True, ["base rules"]),
    ]


def test_bounds_use_per_group_median_and_iqr(measured):
    group_metrics = [
        row.fertility[0] for row in measured.filter("lang = 'ur'").collect()
    ]
    assert {metrics.n_tokens.bit_length() for metrics in group_metrics} == {9}
    values = [metrics.chars_per_token for metrics in group_metrics]
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
    margin = 4 * (q3 - q1) / 1.349 * (1 + 2 / 10)

    bounds_df = fit_quality_bounds(measured)
    assert collect_sorted(bounds_df.select("language").distinct()) == [
        ("ka",),
        ("ur",),
        (None,),
    ]
    predicate = f"language = 'ur' AND measure = 'chars_per_token' AND vocabulary = '{VOCABULARIES[0]}'"
    (group_bounds,) = collect_sorted(bounds_df.filter(predicate), "low", "high")
    assert group_bounds == pytest.approx((median - margin, median + margin), abs=0.01)
    assert collect_sorted(
        fit_quality_bounds(measured.repartition(7))
    ) == collect_sorted(bounds_df)


def test_only_fixed_thresholds_apply_without_fitted_bounds(spark):
    garbled_text = " ".join(f"a\U000f0a11{chr(0xF0000 + n)}" for n in range(20))
    metrics_df = compute_text_metrics(
        create_documents(spark, [generate_text(50, 1), garbled_text])
    )
    result_df = apply_quality_rules(
        metrics_df, fit_quality_bounds(metrics_df, None), None
    )
    assert collect_by_doc_id(result_df, "kept") == [True, False]
