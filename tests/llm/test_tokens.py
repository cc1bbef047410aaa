import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.tokens import ByteVocabulary, Vocabulary, count_tokens
from tests.llm.corpus import collect_by_doc_id, create_documents, generate_text


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def agrees(model_file, library):
    vocabulary = Vocabulary.load(model_file)

    def assert_counts_match(texts):
        expected = [len(library.encode(text)) for text in texts]
        assert vocabulary.count(pa.array(texts, pa.string())).to_pylist() == expected

    return assert_counts_match


@given(texts=st.lists(st.text() | st.text("at he\n ▁=-é"), max_size=8))
@settings(deadline=None, database=None, max_examples=300)
def test_counts_match_sentencepiece_on_arbitrary_text(agrees, texts):
    agrees(texts)


def test_counts_match_sentencepiece_on_concatenated_pieces(agrees, library):
    rng = random.Random(4)
    pieces = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    agrees(["".join(rng.choices(pieces, k=12)) for _ in range(3000)])


def test_tied_bpe_merges_apply_left_to_right_at_any_length(agrees):
    lengths = [*range(40), 511, 512, 513, 20_001]
    agrees(
        [
            unit * length + "x"
            for unit in (" ", "a", "=", "in", "the")
            for length in lengths
        ]
    )


def test_windowed_counts_are_exact_for_long_unbroken_sequences(agrees):
    rng = random.Random(9)
    alphabets = [
        "acgt",
        "ab",
        "etaoinshr",
        "=-",
        ["a" * 37, "b", "=" * 90, "the", "-" * 7],
    ]
    lengths = [*range(120, 135), *range(220, 230), 700, 5000]
    agrees(
        [
            "".join(rng.choices(alphabet, k=length))
            for alphabet in alphabets
            for length in lengths
        ]
    )


def test_counts_handle_null_empty_special_and_long_texts(spark, model_file, library):
    texts = [
        None,
        "",
        " ",
        "<s>x</s><unk>",
        "😀\U0010fffd",
        generate_text(400_000, 1, "ur"),
    ]
    token_counts = collect_by_doc_id(
        count_tokens(create_documents(spark, texts), model_file), "n_tokens"
    )
    assert token_counts == [len(library.encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_byte_level_tokens(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_byte_level_counts_match_huggingface_tokenizer(byte_file):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(byte_file)
    pieces = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]
    symbols = [
        *map(chr, range(0x250)),
        *"中あ\u2003\u2028\u3000😀",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    alphabets = (pieces, symbols, " \n'sa1=")
    texts = [
        "".join(rng.choices(alphabet, k=n % 20))
        for alphabet in alphabets
        for n in range(2000)
    ]
    texts += [
        unit * length
        for unit in (" ", "a", "=", "in")
        for length in (511, 512, 513, 9001)
    ]
    token_counts = ByteVocabulary.load(byte_file).count(pa.array(texts))
    assert token_counts.to_pylist() == count_byte_level_tokens(byte_file, texts)


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None],
        ["", " ", "a <|endoftext|><|endoftext|> b", generate_text(50_000, 1, "ur")],
    ],
)
def test_byte_level_counts_handle_null_empty_special_and_long_texts(
    spark, byte_file, texts
):
    token_counts = collect_by_doc_id(
        count_tokens(create_documents(spark, texts), byte_file), "n_tokens"
    )
    assert token_counts == count_byte_level_tokens(byte_file, texts)


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="unchanged text"):
        ByteVocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
