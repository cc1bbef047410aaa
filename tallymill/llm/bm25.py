"""BM25 inverted index with batched block-max WAND search (Ding and Suel, 2011).

Each item has its own threshold: the minimum score of any run of a given number of its words. A
query containing such a run therefore always matches the item. Posting weights are normalised by
that threshold, so a single bound of 1 applies to all items.

Blocks are ranges of item ids, so they align across posting lists. Search first selects candidate
blocks whose maxima can reach the bound, then runs WAND on those blocks only. Candidate selection
assumes that an item's most common (non-essential) terms match instead of looking them up, which
avoids scanning long posting lists.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallymill.llm.ragged import lengths_to_offsets, offsets_to_row_ids, concat_ranges

_K1 = 1.2
_B = 0.75
_ITEMS_PER_BLOCK = 4

# Slightly below 1, so rounding error cannot drop a run that scores exactly the threshold.
_BOUND_SAFETY_FACTOR = 1 - 1e-9

# An item's most common terms, up to this share of the bound, never make its block a candidate.
_NON_ESSENTIAL_SHARE = 0.5

# Approximate number of (query, block) pairs per search batch.
_CELLS_PER_GROUP = 100_000


@dataclass(frozen=True)
class CollectionStats:
    """BM25 statistics for the full collection, of which an index may cover only a subset.

    ``holders`` is the document frequency of each indexed term.
    """

    items: int
    mean_length: float
    holders: np.ndarray


@dataclass(frozen=True)
class Bm25Index:
    """Postings sorted by term and item, with the maximum weight per block.

    A posting's key is ``term * stride + item``, and its block key is that divided by the block
    size. ``term_openings`` and the ``opening_*`` arrays list, for each term, the blocks in which
    it has essential postings.
    """

    stride: int
    thresholds: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    block_keys: np.ndarray
    block_starts: np.ndarray
    block_maxima: np.ndarray
    term_openings: np.ndarray
    opening_blocks: np.ndarray
    opening_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        offsets: np.ndarray,
        run_length: int,
        stats: CollectionStats,
        threshold_cap_fn: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> "Bm25Index":
        """Build an index from non-empty items, given as a ragged array of dense term ids.

        ``threshold_cap_fn`` takes each word's contribution to its item's score and returns an
        upper limit for each item's threshold.
        """
        lengths = np.diff(offsets)
        stride = -(-len(lengths) // _ITEMS_PER_BLOCK) * _ITEMS_PER_BLOCK
        keys, posting_ids, term_freqs = np.unique(
            terms.astype(np.int64) * stride + offsets_to_row_ids(offsets),
            return_inverse=True,
            return_counts=True,
        )
        term_ids, item_ids = np.divmod(keys, stride)
        doc_freqs = stats.holders[term_ids]
        idf = np.log(1 + (stats.items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = _K1 * (1 - _B + _B * lengths[item_ids] / stats.mean_length)
        weights = idf * term_freqs * (_K1 + 1) / (term_freqs + length_norm)
        thresholds = _min_run_weights(posting_ids, weights, offsets, run_length)
        if threshold_cap_fn:
            thresholds = np.minimum(
                thresholds, threshold_cap_fn((weights / term_freqs)[posting_ids])
            )
        weights /= thresholds[item_ids]

        block_keys, block_starts = np.unique(
            keys // _ITEMS_PER_BLOCK, return_index=True
        )
        is_essential = ~_non_essential_mask(item_ids, doc_freqs, weights)
        essential_keys, essential_starts = np.unique(
            keys[is_essential] // _ITEMS_PER_BLOCK, return_index=True
        )
        essential_terms, essential_blocks = np.divmod(
            essential_keys, stride // _ITEMS_PER_BLOCK
        )
        return cls(
            stride,
            thresholds,
            np.append(keys, np.iinfo(np.int64).max),
            np.append(weights, 0),
            block_keys,
            np.append(block_starts, len(keys)),
            np.maximum.reduceat(weights, block_starts),
            lengths_to_offsets(
                np.bincount(essential_terms, minlength=term_ids[-1] + 1)
            ),
            essential_blocks,
            np.maximum.reduceat(weights[is_essential], essential_starts),
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, item ids and BM25 scores for matches that reach the item's threshold.

        Each query is a row of term ids, with -1 for unknown words. Repeated terms count once.
        """
        queries = np.sort(queries, axis=1)
        queries[:, 1:][queries[:, 1:] == queries[:, :-1]] = -1
        batch_size = max(_CELLS_PER_GROUP * _ITEMS_PER_BLOCK // self.stride, 1)
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start in range(0, len(queries), batch_size):
            query_ids, block_ids = self._live_blocks(
                queries[start : start + batch_size]
            )
            matches += self._pivot_through(
                query_ids + start, queries[query_ids + start], block_ids
            )
        query_ids, item_ids, normalised_scores = map(np.concatenate, zip(*matches))
        return query_ids, item_ids, normalised_scores * self.thresholds[item_ids]

    def _live_blocks(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, block) pairs that could reach the bound if non-essential terms match."""
        query_ids, positions = np.nonzero(queries >= 0)
        terms = queries[query_ids, positions]
        num_blocks = self.stride // _ITEMS_PER_BLOCK
        counts = self.term_openings[terms + 1] - self.term_openings[terms]
        entries = concat_ranges(self.term_openings[terms], counts)
        pair_keys = (
            np.repeat(query_ids * num_blocks, counts) + self.opening_blocks[entries]
        )
        upper_bounds = np.bincount(pair_keys, self.opening_maxima[entries])
        return np.divmod(
            np.flatnonzero(upper_bounds >= _BOUND_SAFETY_FACTOR - _NON_ESSENTIAL_SHARE),
            num_blocks,
        )

    def _pivot_through(
        self, query_ids: np.ndarray, terms: np.ndarray, block_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND on one block per row, with one cursor per term, vectorised across rows."""
        lookup_keys = terms * (self.stride // _ITEMS_PER_BLOCK) + block_ids[:, None]
        entry = np.minimum(
            np.searchsorted(self.block_keys, lookup_keys), len(self.block_keys) - 1
        )
        has_postings = self.block_keys[entry] == lookup_keys
        maxima = self.block_maxima[entry] * has_postings
        cursor, end = (
            self.block_starts[entry],
            self.block_starts[entry + 1] * has_postings,
        )
        base_keys = terms * self.stride

        matches = []
        while (
            is_active := (maxima * (cursor < end)).sum(axis=1) >= _BOUND_SAFETY_FACTOR
        ).any():
            query_ids, base_keys, maxima, cursor, end = (
                a[is_active] for a in (query_ids, base_keys, maxima, cursor, end)
            )
            current_items = np.where(
                cursor < end, self.keys[cursor] - base_keys, self.stride
            )
            order = np.argsort(current_items, axis=1)
            reaches_bound = (
                np.cumsum(np.take_along_axis(maxima, order, axis=1), axis=1)
                >= _BOUND_SAFETY_FACTOR
            )
            rows = np.arange(len(query_ids))
            pivot = current_items[rows, order[rows, reaches_bound.argmax(axis=1)]]

            pivot_keys = base_keys + pivot[:, None]
            before_pivot = current_items < pivot[:, None]
            cursor[before_pivot] = np.searchsorted(self.keys, pivot_keys[before_pivot])
            on_pivot = (cursor < end) & (self.keys[cursor] == pivot_keys)
            scores = (self.weights[cursor] * on_pivot).sum(axis=1)
            is_match = scores >= _BOUND_SAFETY_FACTOR
            matches.append((query_ids[is_match], pivot[is_match], scores[is_match]))
            cursor += on_pivot
        return matches


def _non_essential_mask(
    item_ids: np.ndarray, doc_freqs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Flag each item's most common postings, up to a total weight of ``_NON_ESSENTIAL_SHARE``."""
    order = np.lexsort((-doc_freqs, item_ids))
    cumulative_weights = np.cumsum(weights[order])
    weight_before_item = np.append(0, cumulative_weights)[
        lengths_to_offsets(np.bincount(item_ids))
    ]
    mask = np.empty(len(order), bool)
    mask[order] = (
        cumulative_weights - weight_before_item[item_ids[order]] < _NON_ESSENTIAL_SHARE
    )
    return mask


def _min_run_weights(
    posting_ids: np.ndarray, weights: np.ndarray, offsets: np.ndarray, run_length: int
) -> np.ndarray:
    """Return each item's minimum total weight of distinct terms in a run of ``run_length`` words.

    An item shorter than ``run_length`` is treated as a single run.
    """
    run_counts = np.maximum(np.diff(offsets) - run_length + 1, 1)
    starts = concat_ranges(offsets[:-1], run_counts)
    widths = np.repeat(np.minimum(np.diff(offsets), run_length), run_counts)

    order = np.argsort(posting_ids, kind="stable")
    prev_occurrence = np.full(len(posting_ids), -1)
    duplicates = np.flatnonzero(np.diff(posting_ids[order]) == 0)
    prev_occurrence[order[duplicates + 1]] = order[duplicates]

    scores = np.zeros(len(starts))
    for position in range(run_length):
        indices = starts + np.minimum(position, widths - 1)
        scores += weights[posting_ids[indices]] * (
            (position < widths) & (prev_occurrence[indices] < starts)
        )
    return np.minimum.reduceat(scores, lengths_to_offsets(run_counts)[:-1])
