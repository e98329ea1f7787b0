"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into buckets. Each bucket stores its smallest hash in a 16-bit
register, encoded like a floating-point number: the count of leading zeros plus one, then the ten
bits that follow the first set bit. An empty bucket has a register value of 0.
"""

import functools

import numpy as np

from tillbook.llm import arrays

BUCKETS = 512
REGISTER_DTYPE = np.dtype("<u2")

_MANTISSA_BITS = 10
# Number of hash bits compared; a double can represent this many exactly.
_VALUE_BITS = 52
_MAX_FALSE_NEGATIVE_RATE = 1e-7
_MARGIN_DEVIATIONS = 6


def build_sketches(
    set_indices: np.ndarray, hashes: np.ndarray, set_count: int
) -> np.ndarray:
    """Build one row of registers per set from 64-bit hashes and their set indices."""
    empty_sentinel = 1 << _VALUE_BITS
    min_hashes = np.full(set_count * BUCKETS, empty_sentinel, np.uint64)
    bucket_indices = set_indices * BUCKETS + (hashes % BUCKETS).view(np.int64)
    np.minimum.at(min_hashes, bucket_indices, hashes >> (64 - _VALUE_BITS) | 1)
    # `empty_sentinel` is one bit longer than any hash, so it encodes to a register value of 0.
    fraction, bit_length = np.frexp(min_hashes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = (_VALUE_BITS - bit_length + 1) << _MANTISSA_BITS | mantissa
    return registers.astype(REGISTER_DTYPE).reshape(set_count, BUCKETS)


@functools.cache
def _densification_probe_order() -> np.ndarray:
    """Return a fixed pseudorandom probe sequence for each bucket, one per column."""
    return np.argsort(
        arrays.hash64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones, so that short texts do not match on empty buckets.

    See Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
    """
    flat = registers.ravel()
    source = np.arange(flat.size)
    pending = np.flatnonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for offsets in _densification_probe_order() - np.arange(BUCKETS):
        if not len(pending):
            break
        source[pending] = probed = pending + offsets[pending & (BUCKETS - 1)]
        pending = pending[flat[probed] == 0]
    return (flat[source].astype(np.int64) * BUCKETS + source % BUCKETS).reshape(
        registers.shape
    )


def band_width(threshold: float) -> int:
    """Return the largest LSH band width within the false negative limit at `threshold`, or 1."""
    valid_widths = [
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= _MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit key for each band of `width` registers in each sketch."""
    band_count = BUCKETS // width
    hashes = arrays.hash64(_densify(registers) * BUCKETS + np.arange(BUCKETS))
    return (
        hashes[:, : band_count * width]
        .reshape(-1, band_count, width)
        .sum(axis=2)
        .view(np.int64)
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    load = size / BUCKETS
    other_loads = other_sizes / BUCKETS
    edges = 0.5 ** np.arange(_VALUE_BITS // 2)
    exponent_probs = np.diff(np.exp(-np.outer(load + other_loads, edges)), axis=1)
    bin_widths = edges[1:] / (1 << _MANTISSA_BITS)
    return (
        BUCKETS
        * load
        * other_loads
        / (load + other_loads)
        * (exponent_probs * bin_widths).sum(axis=1)
    )


def estimate_jaccard(
    sketch: np.ndarray, other_sketches: np.ndarray, size: int, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates and filled bucket counts for non-empty sets."""
    matches = np.count_nonzero((other_sketches == sketch) & (sketch != 0), axis=1)
    filled_counts = np.count_nonzero(other_sketches | sketch, axis=1)
    return (
        matches - expected_collisions(size, other_sizes)
    ) / filled_counts, filled_counts


def may_reach_threshold(
    estimates: np.ndarray, filled_counts: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each true similarity could meet the threshold, with a wide safety margin."""
    std_dev = np.sqrt(threshold * (1 - threshold) / filled_counts)
    return estimates >= threshold - _MARGIN_DEVIATIONS * std_dev - 1 / filled_counts
