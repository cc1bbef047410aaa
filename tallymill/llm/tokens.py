"""Count tokens using SentencePiece and byte-level BPE vocabularies.

Texts are split into pre-tokens, whose boundaries no token can cross. Pre-tokens are deduplicated
within each batch, and BPE merges are vectorised over the distinct values.
"""

import json
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tallymill.llm.columns import apply_text_udf, clean_text_col
from tallymill.llm.merging import (
    NO_SYMBOL,
    Merges,
    find_sorted_indices,
    encode_pair_keys,
)
from tallymill.llm.ragged import code_points, row_sums, utf8_bytes

_SPACE_PIECE = "\N{LOWER ONE EIGHTH BLOCK}"

# The lowest code points that need two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)

# Byte-level BPE pre-tokens: contractions, letters, digits, other symbols and whitespace.
_PRE_TOKENIZER_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to 256 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Inputs used to detect models that normalise characters or whitespace, or are not plain BPE.
_PROBE_TEXTS = (
    "  Two  spaces ",
    "ﬁ①é\t\n\x00\U0010fffd",
    "<s>internationalisations 1984</s>",
)


def count_tokens(
    docs: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, matching the model's own library when it adds no special tokens.

    The model is loaded once on the driver: a ``.json`` file as :class:`ByteVocabulary`, any other
    as :class:`Vocabulary`. Null or empty text has zero tokens. Among pairs of equal rank, the
    leftmost is merged first. Rows are processed independently, without a shuffle.
    """
    vocabulary = (ByteVocabulary if model_file.endswith(".json") else Vocabulary).load(
        model_file
    )
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(vocabulary.count, "long", clean_text_col(text_column)),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece BPE model.

    Single characters have the lowest symbol IDs. ``<s>`` is treated as plain text.
    """

    characters: np.ndarray
    neighbours: np.ndarray
    merges: Merges

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a BPE model with byte fallback and no normalisation. Reject any other model."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_PIECE, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        symbol_ids = {
            piece: n
            for n, piece in enumerate(sorted(scores, key=lambda p: (len(p), p)))
        }
        if any(
            " " in piece.lstrip(" ") or not symbol_ids.keys() >= set(piece)
            for piece in scores
        ):
            raise ValueError(
                f"{model_file} has pieces that span words or cannot be merged"
            )

        score_to_rank = {
            score: n
            for n, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = Merges.of(
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                score_to_rank[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        )
        adjacent_pairs = {
            encode_pair_keys(symbol_ids[a], symbol_ids[b])
            for piece in scores
            for a, b in pairwise(piece)
        }
        characters = np.array([ord(piece) for piece in symbol_ids if len(piece) == 1])
        vocabulary = cls(characters, np.array(sorted(adjacent_pairs)), merges)
        probes = [*_PROBE_TEXTS, *scores]
        expected_counts = [
            len(tokens) for tokens in model.encode(probes, num_threads=1)
        ]
        if vocabulary.count(pa.array(probes)).to_pylist() != expected_counts:
            raise ValueError(
                f"{model_file} is no BPE model with byte fallback and unchanged text"
            )
        return vocabulary

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        prefixed_texts = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, _SPACE_PIECE, " "), ""
        )
        data, text_offsets = utf8_bytes(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        tokens_per_word = self._count_words(words.dictionary)[words.indices.to_numpy()]
        totals = row_sums(tokens_per_word, np.searchsorted(word_offsets, text_offsets))
        return pa.array(np.where(np.diff(text_offsets) > 1, totals, 0))

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, first splitting at character pairs that occur in no piece."""
        char_codes, word_offsets = code_points(words)
        symbols = find_sorted_indices(self.characters, char_codes)
        is_boundary = np.ones(len(char_codes) + 1, bool)
        is_boundary[1:-1] = (
            find_sorted_indices(
                self.neighbours, encode_pair_keys(symbols[:-1], symbols[1:])
            )
            < 0
        )
        is_boundary[word_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        starts = offsets[:-1]
        counts = self.merges.survivors(symbols, offsets)
        byte_fallback_counts = (
            np.searchsorted(_UTF8_WIDTH_THRESHOLDS, char_codes[starts], side="right")
            + 1
        )
        counts = np.where(symbols[starts] == NO_SYMBOL, byte_fallback_counts, counts)
        return row_sums(counts, np.searchsorted(offsets, word_offsets))


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE model in ``tokenizers`` format. Each special token counts as one token."""

    byte_symbols: np.ndarray
    specials: str
    merges: Merges

    @classmethod
    def load(cls, model_file: str) -> "ByteVocabulary":
        """Load a model with the default pre-tokenizer and no normalisation. Reject any other."""
        tokenizer = json.loads(Path(model_file).read_text("utf-8"))
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(
                f"{model_file} is no byte-level BPE model with unchanged text"
            )
        symbol_ids = tokenizer["model"]["vocab"]
        merge_rules = tokenizer["model"]["merges"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule for rule in merge_rules
        )
        merges = Merges.of(
            (symbol_ids[left], symbol_ids[right], rank, symbol_ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        )
        extra_code_points = iter(range(256, 512))
        byte_chars = (
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        )
        added_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]), reverse=True
        )
        special_token_pattern = "|".join(map(regex.escape, added_tokens)) or "(?!)"
        return cls(
            np.array([symbol_ids[char] for char in byte_chars]),
            special_token_pattern,
            merges,
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        split_texts = [regex.split(self.specials, text) for text in texts.to_pylist()]
        pre_tokens = pa.array(
            (
                [
                    word
                    for part in parts
                    for word in _PRE_TOKENIZER_PATTERN.findall(part)
                ]
                for parts in split_texts
            ),
            pa.list_(pa.string()),
        )
        words = pre_tokens.values.dictionary_encode()
        data, offsets = utf8_bytes(words.dictionary)
        tokens_per_word = self.merges.survivors(self.byte_symbols[data], offsets)
        totals = row_sums(
            tokens_per_word[words.indices.to_numpy()], pre_tokens.offsets.to_numpy()
        )
        return pa.array(
            totals + np.array([len(parts) - 1 for parts in split_texts], np.int64)
        )


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (tokenizer["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token[name]
            for token in tokenizer["added_tokens"]
            for name in unsupported_token_flags
        )
    )
