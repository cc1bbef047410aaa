"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Shingle hashes are bucketed by their leading bits. Each bucket's minimum hash is stored as a 16-bit
register: the number of leading zeros and the ten bits after the first set bit. A sketch therefore
takes a quarter of the space of a MinHash, at the cost of random register collisions, which the
estimator corrects for.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.ragged import (
    to_list_array,
    to_struct_array,
    extend_hash,
    lengths_to_offsets,
    offsets_to_row_ids,
    mix64,
    tokenize_whitespace,
)

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
SKETCH_SCHEMA = "n_shingles long, digest binary, registers binary, bands array<long>"

# Number of hash bits used after the bucket index, limited to what a double represents exactly.
_FRACTION_BITS = 53


def rows_per_band(threshold: float, miss_probability: float) -> int:
    """Return the largest LSH band size meeting ``miss_probability`` at the threshold, else 1."""
    band_sizes = range(1, NUM_BUCKETS + 1)
    valid_sizes = (
        r
        for r in band_sizes
        if (1 - threshold**r) ** (NUM_BUCKETS // r) <= miss_probability
    )
    return max(valid_sizes, default=1)


def sketches_needed(threshold: float, band_rows: int, miss_probability: float) -> int:
    """Return the number of sketches needed to meet ``miss_probability`` at the threshold."""
    sketch_miss_prob = (1 - threshold**band_rows) ** (NUM_BUCKETS // band_rows)
    return (
        math.ceil(math.log(miss_probability, sketch_miss_prob))
        if sketch_miss_prob
        else 1
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes and the per-text offsets."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    row_ids = offsets_to_row_ids(words.offsets)

    # Zero-pad each text so that one with fewer than ``width`` words produces a single shingle.
    positions = np.arange(len(row_ids)) + row_ids * width
    padded = np.zeros(len(row_ids) + len(texts) * width, np.uint64)
    padded[positions] = words.distinct_hashes()[words.ids]
    shingle_counts = np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    starts = positions[
        np.arange(len(row_ids)) - words.offsets[row_ids] < shingle_counts[row_ids]
    ]
    hashes = padded[starts]
    for word_idx in range(1, width):
        hashes = extend_hash(hashes, padded[starts + word_idx])
    hashes = mix64(hashes)
    offsets = lengths_to_offsets(shingle_counts)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    """Return a list of distinct shingle hashes for each text."""
    hashes, offsets = shingle_hashes(texts, width)
    return to_list_array(hashes.view(np.int64), offsets)


def sketch(width: int, band_rows: int, texts: pa.Array) -> pa.Array:
    """Compute each text's shingle set size, set digest, registers and LSH band keys."""
    hashes, offsets = shingle_hashes(texts, width)
    registers = _build_registers(hashes, offsets)
    digests = [
        xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
    ]
    bands = _band_keys(_fill_empty_buckets(registers), band_rows)
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        registers=pa.array([row.tobytes() for row in registers], pa.binary()),
        bands=to_list_array(
            bands.ravel().view(np.int64), np.arange(len(texts) + 1) * bands.shape[1]
        ),
    )


def extra_band_keys(band_rows: int, shingles: pa.Array, seeds: pa.Array) -> pa.Array:
    """Compute extra band keys for each shingle hash list, using an independent sketch per seed."""
    seeds = seeds.to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(pc.list_value_length(shingles).to_numpy())
    hashes = mix64(
        shingles.flatten().to_numpy().view(np.uint64)
        ^ seeds[offsets_to_row_ids(offsets)]
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    bands = (
        _band_keys(_fill_empty_buckets(_build_registers(hashes, offsets)), band_rows)
        ^ seeds[:, None]
    )
    return to_list_array(
        bands.ravel().view(np.int64), np.arange(len(seeds) + 1) * bands.shape[1]
    )


def estimate(
    left: pa.Array, left_size: pa.Array, right: pa.Array, right_size: pa.Array
) -> pa.Array:
    """Return each sketch pair's collision-corrected ``jaccard`` and count of used ``buckets``."""
    left, right = (
        np.frombuffer(b"".join(side.to_pylist()), "<u2").reshape(-1, NUM_BUCKETS)
        for side in (left, right)
    )
    num_used = np.count_nonzero(left | right, axis=1)
    num_matches = np.count_nonzero((left == right) & (left > 0), axis=1)
    same_zeros_prob = (
        _leading_zero_probabilities(left_size) * _leading_zero_probabilities(right_size)
    ).sum(axis=1)
    expected_collisions = NUM_BUCKETS * same_zeros_prob / 2**MANTISSA_BITS
    return to_struct_array(
        jaccard=(num_matches - expected_collisions) / (num_used - expected_collisions),
        buckets=num_used,
    )


def _leading_zero_probabilities(set_sizes: pa.Array) -> np.ndarray:
    """Return the distribution of leading zeros in a bucket's minimum hash for each set size."""
    tail_probs = np.exp(
        -np.outer(
            set_sizes.to_numpy() / NUM_BUCKETS, 0.5 ** np.arange(_FRACTION_BITS + 1)
        )
    )
    return np.diff(tail_probs, axis=1)


def _build_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set of sorted hashes. An empty bucket's register is 0."""
    flat_indices = offsets_to_row_ids(offsets) * NUM_BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_positions = np.flatnonzero(np.diff(flat_indices, prepend=-1))
    fractions = (hashes[min_positions] << BUCKET_BITS) >> (64 - _FRACTION_BITS) | 1
    mantissas, bit_lengths = np.frexp(fractions.astype(np.float64))
    truncated_mantissas = ((2 * mantissas - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(offsets) - 1) * NUM_BUCKETS, "<u2")
    registers[flat_indices[min_positions]] = (
        _FRACTION_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | truncated_mantissas
    return registers.reshape(-1, NUM_BUCKETS)


def _fill_empty_buckets(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own probe sequence.

    Without this densification (Shrivastava, 2017), all short texts would collide on empty bands.
    """
    probe_keys = mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    )
    tagged = registers.astype(np.uint64) << BUCKET_BITS | np.arange(
        NUM_BUCKETS, dtype=np.uint64
    )
    filled = tagged.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in np.argsort(probe_keys, axis=0):
        candidates = tagged[rows, source_buckets[buckets]]
        is_nonempty = candidates >= NUM_BUCKETS
        filled[rows[is_nonempty], buckets[is_nonempty]] = candidates[is_nonempty]
        rows = rows[~is_nonempty]
        buckets = buckets[~is_nonempty]
    return filled


def _band_keys(registers: np.ndarray, band_rows: int) -> np.ndarray:
    num_bands = NUM_BUCKETS // band_rows
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(band_rows):
        keys = extend_hash(keys, registers[:, row : num_bands * band_rows : band_rows])
    return keys
