"""Helpers for text batches stored as ragged NumPy arrays: flat values plus row offsets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use roughly 50x the memory of the input text.
_SLICE_BYTES = 2 * 1024 * 1024

# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's elements, which may be vectors. An empty row sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
    """Return the updated sequence hashes after appending one symbol to each sequence."""
    return mix64(hashes + np.uint64(0x9E3779B97F4A7C15)) ^ symbols


def iter_bounded_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole rows, each exceeding ``_SLICE_BYTES`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end].cast(pa.string())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and row offsets of non-null texts."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and row offsets of non-null texts."""
    points = np.frombuffer(
        utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a text batch: a ragged array of indexes into ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def tokenize_whitespace(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def tokenize_lexical(texts: pa.Array, digits: bool = True) -> WordBatch:
    """Extract lowercased runs of letters, combining marks and optionally digits, in any script."""
    raw_tokens = tokenize_whitespace(texts)
    word_class = r"\pL\pN" if digits else r"\pL"
    separator_pattern = rf"^[^{word_class}]+|[^{word_class}\pM][^{word_class}]*"
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.distinct), _UNSPACED_LETTER, r" \0 "
    )
    subtokens = tokenize_whitespace(
        pc.replace_substring_regex(spaced, separator_pattern, " ")
    )
    counts = np.diff(subtokens.offsets)[raw_tokens.ids]
    ids = subtokens.ids[concat_ranges(subtokens.offsets[raw_tokens.ids], counts)]
    return WordBatch(
        subtokens.distinct, ids, lengths_to_offsets(counts)[raw_tokens.offsets]
    )
