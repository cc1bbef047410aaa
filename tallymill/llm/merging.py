"""Vectorized byte-pair encoding (BPE) merges for any vocabulary.

The pre-tokens of a batch form one ragged array of symbols. At each step, every sequence merges its
lowest-ranked pair. When no more merges apply, the remaining symbols are its tokens.

Each step scans a whole sequence to apply one merge, so long sequences are split into overlapping
windows. A tokenization is correct if every pair of adjacent tokens is unchanged when re-encoded in
isolation. This holds for adjacent tokens within a window, so two windows can be stitched together
at any token they share.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np

from tallymill.llm.ragged import lengths_to_offsets, offsets_to_row_ids, concat_ranges

NO_SYMBOL = -1
_NO_MERGE_RANK = 2**31 - 1

_WINDOW_SIZE = 128


def encode_pair_keys(
    left: np.ndarray | int, right: np.ndarray | int
) -> np.ndarray | int:
    """Pack each pair of symbols into a single integer key."""
    return (left << 32) + right


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted pair keys, with the rank and merged symbol of each pair."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, rules: Iterable[tuple[int, int, int, int]]) -> "Merges":
        """Build a merge table from ``(left, right, rank, merged)`` rules."""
        keyed_rules = sorted(
            (encode_pair_keys(left, right), *rest) for left, right, *rest in rules
        )
        if not keyed_rules:
            raise ValueError("a vocabulary needs at least one merge")
        pairs, ranks, merged = np.array(keyed_rules).T.copy()
        return cls(pairs, np.append(ranks, _NO_MERGE_RANK), merged)

    def survivors(
        self, symbols: np.ndarray, offsets: np.ndarray, window_size: int = _WINDOW_SIZE
    ) -> np.ndarray:
        """Count each sequence's tokens after merging. Rank ties go to the leftmost pair."""
        lengths = np.diff(offsets)
        counts = np.empty(len(lengths), np.int64)
        is_short = lengths <= window_size
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        long_ids = np.flatnonzero(~is_short)
        stride = window_size * 3 // 4
        if not len(long_ids):
            return counts

        window_offsets = lengths_to_offsets(
            (lengths[long_ids] - window_size - 1) // stride + 2
        )
        row_ids = offsets_to_row_ids(window_offsets)
        starts = offsets[long_ids][row_ids] + stride * (
            np.arange(len(row_ids)) - window_offsets[row_ids]
        )
        window_lengths = np.minimum(
            offsets[long_ids + 1][row_ids] - starts, window_size
        )
        boundaries = self._token_edges(symbols, starts, window_lengths)

        @cache
        def compute_boundaries(window: bytes) -> np.ndarray:
            window_symbols = np.frombuffer(window, symbols.dtype)
            return self._token_edges(
                window_symbols, np.array([0]), np.array([len(window_symbols)])
            )[0]

        def tokenize_window(end: int, start: int) -> np.ndarray:
            return start + compute_boundaries(
                symbols[start : min(start + window_size, end)].tobytes()
            )

        for seq_id, first, last in zip(long_ids, window_offsets, window_offsets[1:]):
            count = _stitch_windows(
                boundaries[first:last], partial(tokenize_window, offsets[seq_id + 1])
            )
            if count is None:
                seq_symbols = symbols[offsets[seq_id] : offsets[seq_id + 1]]
                (count,) = self.survivors(
                    seq_symbols, np.array([0, len(seq_symbols)]), 2 * window_size
                )
            counts[seq_id] = count
        return counts

    def _token_edges(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Merge each window independently and return its token boundaries, including the end."""
        is_boundary = np.ones((lengths + 1).sum(), bool)
        counts = self._merge_in_step(
            symbols[concat_ranges(starts, lengths)], lengths, is_boundary
        )
        return np.split(
            concat_ranges(starts, lengths + 1)[is_boundary],
            lengths_to_offsets(counts + 1)[1:-1],
        )

    def _merge_in_step(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        is_boundary: np.ndarray | None = None,
    ) -> np.ndarray:
        """Merge all sequences in lockstep and return their token counts.

        Finished sequences are dropped from the working arrays. ``is_boundary`` has one flag per
        symbol and one after each sequence. Each merge clears a flag in place.
        """
        symbols = np.insert(symbols, lengths_to_offsets(lengths)[1:], NO_SYMBOL)
        rule_ids = find_sorted_indices(
            self.pairs, encode_pair_keys(symbols, np.roll(symbols, -1))
        )
        counts = lengths.copy()
        active_ids = np.arange(len(lengths))
        original_positions = np.arange(len(symbols), dtype=np.int32)
        while len(active_ids):
            padded_lengths = counts[active_ids] + 1
            sort_keys = self.ranks[rule_ids] << 32 | np.arange(len(rule_ids))
            min_keys = np.minimum.reduceat(
                sort_keys, lengths_to_offsets(padded_lengths)[:-1]
            )
            has_merge = min_keys >> 32 < _NO_MERGE_RANK
            pos = min_keys[has_merge] & 0xFFFFFFFF
            symbols[pos] = self.merged[rule_ids[pos]]
            rule_ids[pos] = find_sorted_indices(
                self.pairs, encode_pair_keys(symbols[pos], symbols[pos + 2])
            )
            rule_ids[pos - 1] = find_sorted_indices(
                self.pairs, encode_pair_keys(symbols[pos - 1], symbols[pos])
            )

            keep_mask = np.repeat(has_merge, padded_lengths)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            rule_ids = rule_ids[keep_mask]
            active_ids = active_ids[has_merge]
            counts[active_ids] -= 1
            if is_boundary is not None:
                is_boundary[original_positions[pos + 1]] = False
                original_positions = original_positions[keep_mask]
        return counts


def _stitch_windows(
    windows: list[np.ndarray], tokenize_window: Callable[[int], np.ndarray]
) -> int | None:
    """Count a sequence's tokens from the token boundaries of its windows.

    Return None if the windows are too narrow to stitch. In a run of one repeated symbol, a window
    may be misaligned with the preceding tokens and share none of them. A replacement window is then
    tokenized, starting at the boundary of one of those tokens.
    """
    count, tokens = 0, list(pairwise(windows[0].tolist()))

    def try_stitch(boundaries: np.ndarray) -> bool:
        nonlocal count, tokens
        next_tokens = list(pairwise(boundaries.tolist()))
        shared = min(set(tokens).intersection(next_tokens), default=None)
        if shared is None or boundaries[-1] <= tokens[-1][1]:
            return False
        count, tokens = (
            count + tokens.index(shared),
            next_tokens[next_tokens.index(shared) :],
        )
        return True

    for window in windows[1:]:
        while tokens[-1][1] < window[-1]:
            if not (
                try_stitch(window)
                or try_stitch(tokenize_window(tokens[len(tokens) // 2][0]))
            ):
                return None
    return count + len(tokens)
