"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

The top 8 bits of a hash select its bucket. Each bucket stores its minimum hash in a 16-bit register: 5 bits for
the number of leading zeros, 10 for the bits after the leading one, and 1 to flag the register as densified.

Small sets leave buckets empty, and LSH bands of empty registers would all collide. Densification (Shrivastava,
2017) fills each empty bucket from the first non-empty one in its own probe order, so two sets match on a register
with probability close to their Jaccard similarity. Estimates ignore densified registers.
"""

import numpy as np

from basketry.llm.arrays import splitmix64, segment_ids, run_start_mask

NUM_BUCKETS = 256
REGISTER_BYTES = 2

_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15


def _build_densification_order() -> np.ndarray:
    """Build a [source, target] bucket matrix.

    The high byte is the source's rank in the target's probe order, and the low byte is the source's index.
    """
    sort_keys = splitmix64(
        np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64)
    ).reshape(NUM_BUCKETS, NUM_BUCKETS)
    return (sort_keys.argsort(axis=0) << 8 | np.arange(NUM_BUCKETS)[:, None]).astype(
        np.uint16
    )


_DENSIFICATION_ORDER = _build_densification_order()


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. Each set's hashes must be sorted in ascending order."""
    min_idx = np.flatnonzero(run_start_mask(hashes >> 56, offsets))
    fraction, exponent = np.frexp((hashes[min_idx] << 8 >> 12 | 1).astype(float))
    zeros = np.minimum(52 - exponent, _MAX_ZEROS)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(offsets) - 1, NUM_BUCKETS), _DENSIFIED_FLAG, "<u2")
    registers[segment_ids(np.searchsorted(min_idx, offsets)), hashes[min_idx] >> 56] = (
        zeros << _MANTISSA_BITS | mantissa
    )
    for row in registers:
        is_empty = row == _DENSIFIED_FLAG
        if 0 < np.count_nonzero(is_empty) < NUM_BUCKETS:
            row[is_empty] |= row[
                _DENSIFICATION_ORDER[~is_empty].min(axis=0)[is_empty] & 0xFF
            ]
    return registers


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets used per sketch pair. Sets must be non-empty."""
    num_buckets = np.count_nonzero(left & right & _DENSIFIED_FLAG == 0, axis=1)
    num_matches = np.count_nonzero((left == right) & (left < _DENSIFIED_FLAG), axis=1)
    return (
        num_matches - expected_collisions(left_sizes, right_sizes)
    ) / num_buckets, num_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register matches caused by truncation for disjoint sets of these sizes.

    A bucket's minimum hash is exponentially distributed. Each leading-zero count covers a range of values that
    the mantissa splits into equal intervals, and a collision occurs when both minima fall in the same interval.
    """
    rate_a = left_sizes[:, None] / NUM_BUCKETS
    rate_b = right_sizes[:, None] / NUM_BUCKETS
    low = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    in_range = (
        rate_a
        * rate_b
        / (rate_a + rate_b)
        * (np.exp(-(rate_a + rate_b) * low) - np.exp(-(rate_a + rate_b) * 2 * low))
    )
    return NUM_BUCKETS * (in_range * low).sum(axis=1) / (1 << _MANTISSA_BITS)


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the widest band, in registers, whose false negative rate at `threshold` is at most `max_miss_rate`."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_BUCKETS // width) <= max_miss_rate
        ),
        default=1,
    )
