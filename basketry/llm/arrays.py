"""Ragged arrays: short segments stored in one flat array, where segment i is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a segment or differ from the previous value."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start[:-1]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    values = values + GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


class IntMap:
    """A read-only hash table of non-negative integers, with linear probing and vectorized lookups."""

    def __init__(self, entries: Mapping[int, int], default: int):
        self._bits = (3 * len(entries) + 1).bit_length()
        capacity = 1 << self._bits
        keys = [-1] * capacity
        values = [default] * capacity
        for key, slot in zip(
            entries, self._home(np.fromiter(entries, np.int64)).tolist()
        ):
            while keys[slot] >= 0:
                slot = (slot + 1) % capacity
            keys[slot], values[slot] = key, entries[key]
        self._keys = np.array(keys, np.int64)
        self._values = np.array(values, np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._values[slots].astype(np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO >> (64 - self._bits)).view(np.int64)
