"""Fertility metrics for public tokenizers: characters per token, byte fallback and token entropy.

Each word is encoded separately with one leading space, so whitespace does not affect the metrics
and each distinct word is encoded only once per batch.
"""

import base64
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken

from tallymill.llm.ragged import (
    WordBatch,
    code_points,
    lengths_to_offsets,
    offsets_to_row_ids,
    row_sums,
    concat_ranges,
)

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")

# Unicode script names. Unlisted scripts map to OTHER_SCRIPT, texts without letters to NO_SCRIPT.
SCRIPTS = """Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Tamil
    Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer
    Hiragana Katakana Han""".split()
OTHER_SCRIPT, NO_SCRIPT = "Other", "None"

_LETTER_SCRIPT_PATTERN = regex.compile(
    r"(?=\p{L})(?:" + "".join(rf"(\p{{{name}}})|" for name in SCRIPTS) + "(.))"
)

# Byte-level BPE pre-tokenization within a word: contractions, letters, digits, symbols and spaces.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


@dataclass(frozen=True)
class PieceEncoder:
    """A SentencePiece encoder with byte fallback for out-of-vocabulary characters."""

    content: bytes

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        tokens = list(range(self._model.get_piece_size()))
        return np.logical_or(
            self._model.is_byte(tokens), self._model.is_unknown(tokens)
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-word offsets."""
        tokens = self._model.encode(words, num_threads=1) if words else []
        offsets = lengths_to_offsets(
            np.fromiter(map(len, tokens), np.int64, len(words))
        )
        return np.fromiter(chain.from_iterable(tokens), np.int64, offsets[-1]), offsets


@dataclass(frozen=True)
class ByteEncoder:
    """A byte-level BPE encoder. Tokens containing a partial UTF-8 character count as fallbacks."""

    content: bytes

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = map(bytes.split, self.content.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _model(self) -> tiktoken.Encoding:
        word_separator = {"\n": max(self._ranks.values()) + 1}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=word_separator,
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        is_invalid_utf8 = np.zeros(self._model.n_vocab, bool)
        for token, rank in self._ranks.items():
            is_invalid_utf8[rank] = token.decode(errors="ignore").encode() != token
        return is_invalid_utf8

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-word offsets."""
        lines = "".join(f" {word}\n" for word in words)
        tokens = self._model.encode_to_numpy(lines, allowed_special="all").astype(
            np.int64
        )
        word_ends = np.flatnonzero(tokens == self._model.max_token_value)
        return np.delete(tokens, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )


Encoder = PieceEncoder | ByteEncoder


def load_encoder(path: str) -> Encoder:
    """Load a SentencePiece ``.model`` or a ``.tiktoken`` file as an encoder to send to tasks."""
    encoder_classes = {".model": PieceEncoder, ".tiktoken": ByteEncoder}
    if Path(path).suffix not in encoder_classes:
        raise ValueError(f"{path} is neither a .model nor a .tiktoken file")
    return encoder_classes[Path(path).suffix](Path(path).read_bytes())


def measure_fertility(
    encoder: Encoder,
    words: WordBatch,
    distinct_words: list[str],
    char_counts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute ``n_tokens`` and the ``MEASURES`` for each text. All are 0 if it has no words."""
    word_tokens, word_offsets = encoder.encode(distinct_words)
    tokens_per_word = np.diff(word_offsets)[words.ids]
    tokens = word_tokens[concat_ranges(word_offsets[words.ids], tokens_per_word)]
    offsets = lengths_to_offsets(tokens_per_word)[words.offsets]
    totals = np.maximum(np.diff(offsets), 1)

    text_token_keys, counts = np.unique(
        offsets_to_row_ids(offsets) << 32 | tokens, return_counts=True
    )
    probs = counts / totals[text_token_keys >> 32]
    return {
        "n_tokens": np.diff(offsets),
        "chars_per_token": char_counts / totals,
        "fallback_share": row_sums(
            encoder.is_fallback[tokens].astype(np.int64), offsets
        )
        / totals,
        "token_entropy": np.bincount(
            text_token_keys >> 32, probs * np.log2(1 / probs), len(totals)
        )
        + 0.0,
    }


def detect_dominant_scripts(words: WordBatch) -> pa.Array:
    """Return the script with the most letters per text, classifying words by their first letter."""
    codepoints, offsets = code_points(words.distinct)
    script_names = pa.array([NO_SCRIPT, *SCRIPTS, OTHER_SCRIPT])
    script_lookup = np.zeros(int(codepoints.max(initial=0)) + 1, np.int64)
    for codepoint in np.flatnonzero(np.bincount(codepoints)).tolist():
        if match := _LETTER_SCRIPT_PATTERN.match(chr(codepoint)):
            script_lookup[codepoint] = match.lastindex

    script_ids = script_lookup[codepoints]
    letter_offsets = lengths_to_offsets(script_ids > 0)[offsets]
    word_scripts = np.append(script_ids[script_ids > 0], 0)[letter_offsets[:-1]]
    num_texts = len(words.offsets) - 1
    flat_indices = (
        offsets_to_row_ids(words.offsets) * len(script_names) + word_scripts[words.ids]
    )
    letter_counts = np.bincount(
        flat_indices, np.diff(letter_offsets)[words.ids], num_texts * len(script_names)
    )
    return script_names.take(
        letter_counts.reshape(num_texts, len(script_names)).argmax(axis=1)
    )
