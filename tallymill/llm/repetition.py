"""Exact within-text repetition counts for duplicate lines and repeated word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.ragged import (
    WordBatch,
    extend_hash,
    lengths_to_offsets,
    offsets_to_row_ids,
    row_sums,
)


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    row_ids = offsets_to_row_ids(lines.offsets.to_numpy())[non_blank]
    line_ids = lines.values.dictionary_encode().indices.to_numpy()[non_blank]
    sorted_keys = np.sort(row_ids << 32 | line_ids)
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=len(texts)
    )


def count_repeated_words(words: WordBatch, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text.

    Hashing narrows the search to a few candidate n-grams, which are then compared word by word.
    """
    row_ids = offsets_to_row_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(row_ids)) + ngram_size <= words.offsets[row_ids + 1]
    )
    hashes = row_ids[starts].astype(np.uint64)
    for offset in range(ngram_size):
        hashes = extend_hash(hashes, words.ids[starts + offset].astype(np.uint64))
    hash_order = np.argsort(hashes)
    starts = starts[hash_order[_equals_a_neighbour(hashes[None, hash_order])]]

    ngrams = np.stack(
        [row_ids[starts], *(words.ids[starts + offset] for offset in range(ngram_size))]
    )
    ngram_order = np.lexsort(ngrams)
    is_repeat_start = np.zeros(len(row_ids), bool)
    is_repeat_start[
        starts[ngram_order[_equals_a_neighbour(ngrams[:, ngram_order])]]
    ] = True
    cumulative_starts = lengths_to_offsets(is_repeat_start)
    is_covered = (
        cumulative_starts[1:]
        > cumulative_starts[np.maximum(np.arange(len(row_ids)) + 1 - ngram_size, 0)]
    )
    return row_sums(is_covered.astype(np.int64), words.offsets)


def _equals_a_neighbour(columns: np.ndarray) -> np.ndarray:
    equals_next = (columns[:, 1:] == columns[:, :-1]).all(axis=0)
    return (np.append(equals_next, False) | np.append(False, equals_next))[
        : columns.shape[1]
    ]
