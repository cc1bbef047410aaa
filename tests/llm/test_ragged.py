import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.ragged import (
    iter_bounded_slices,
    tokenize_lexical,
    tokenize_whitespace,
)

TEXTS = st.lists(st.text("aB1é́ß中 \t\n\x0b\x1c\xa0.,'", max_size=25), max_size=6)


def unpack_words(words):
    flat_words = words.distinct.take(words.ids).to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenize_whitespace_splits_on_ascii_whitespace_only(texts):
    expected = [regex.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert (
        unpack_words(tokenize_whitespace(pa.array(["sliced off", *texts])[1:]))
        == expected
    )


def test_tokenize_lexical_lowercases_drops_punctuation_and_splits_unspaced_scripts():
    texts = pa.array(["It's É-4, ok?!", "", "... 12", "中文x é"])
    assert unpack_words(tokenize_lexical(texts)) == [
        ["it", "s", "é", "4", "ok"],
        [],
        ["12"],
        ["中", "文", "x", "é"],
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenize_lexical_without_digits_returns_words_iff_text_has_letters(texts):
    words = unpack_words(tokenize_lexical(pa.array(texts, pa.string()), digits=False))
    assert list(map(bool, words)) == [
        bool(regex.search(r"\p{L}", text)) for text in texts
    ]


def test_bounded_slices_preserve_whole_texts_and_order():
    texts = ["a" * 5_000_000, "", "b" * 1_500_000, "c" * 1_500_000, "d"]
    batches = [batch.to_pylist() for batch in iter_bounded_slices(pa.array(texts))]
    assert len(batches) > 2
    assert sum(batches, []) == texts
