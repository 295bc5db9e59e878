"""Interpolated Kneser-Ney character 4-gram models (Chen and Goodman, 1998), stored as sorted hash arrays.

An n-gram is packed into one integer, 16 bits per symbol, with the oldest symbol in the lowest bits. A right
shift drops the oldest symbol, and masking off the newest symbol gives the context.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from basketry.llm.arrays import splitmix64, lengths_to_offsets, segment_sums
from basketry.llm.blocks import TextBlock
from basketry.llm.characters import ACCENT, CAPITAL, SMALL_LETTER, character_kinds

ORDER = 4
SYMBOL_BITS = 16

_GAP = 1
_GRAMS_AT_ONCE = 1 << 21


class HashArray(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NgramLevel(NamedTuple):
    """One order of a model: discounted n-gram probabilities (`direct`) and context backoff weights (`leftover`)."""

    direct: HashArray
    leftover: HashArray


def estimate_discount(once: int | Column, twice: int | Column) -> float | Column:
    """Estimate the absolute discount, always between 0 and 1, from the numbers of n-grams seen once and twice."""
    return (once + 3) / (once + 2 * twice + 4)


def build_levels(grams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Build a model's levels, lowest order first, from the counts of distinct n-grams.

    Lower orders use continuation counts: the number of distinct symbols seen before each n-gram.
    """
    levels = []
    for order in range(ORDER, 0, -1):
        discount = estimate_discount(
            np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
        )
        contexts, context_idx, num_followers = np.unique(
            _context(grams, order), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts)
        probs = _build_hash_array(grams, (counts - discount) / totals[context_idx])
        levels.append(
            NgramLevel(
                probs, _build_hash_array(contexts, discount * num_followers / totals)
            )
        )
        grams, counts = np.unique(grams >> SYMBOL_BITS, return_counts=True)
    return levels[::-1]


def surprisal(
    models: Sequence[Sequence[NgramLevel]], grams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of each n-gram's last symbol given its context."""
    lookup_keys = []
    for order in range(1, ORDER + 1):
        suffix = grams >> (SYMBOL_BITS * (ORDER - order))
        lookup_keys.append(
            [
                np.unique(splitmix64(keys), return_inverse=True)
                for keys in (suffix, _context(suffix, order))
            ]
        )
    for levels in models:
        probability = np.full(len(grams), 2.0**-SYMBOL_BITS)
        for level, ((gram_hashes, gram_idx), (context_hashes, context_idx)) in zip(
            levels, lookup_keys
        ):
            probability *= level.leftover.get(context_hashes, 1)[context_idx]
            probability += level.direct.get(gram_hashes, 0)[gram_idx]
        yield -np.log2(probability)


def iter_ngrams(
    block: TextBlock, symbol_map: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams, one ending at each symbol, with per-text offsets. Long texts span several chunks."""
    code_points, offsets = block.code_points()
    symbols = symbol_map[code_points]
    after_separator = np.append(True, symbols == _GAP)
    after_separator[offsets] = True
    keep_mask = (symbols != _GAP) | ~after_separator[:-1]
    offsets = lengths_to_offsets(segment_sums(keep_mask, offsets))
    packed = np.ndarray(
        offsets[-1],
        "<u8",
        np.pad(symbols[keep_mask], (ORDER - 1, 1)),
        strides=(SYMBOL_BITS // 8,),
    )
    for start in range(0, len(packed), _GRAMS_AT_ONCE):
        grams = packed[start : start + _GRAMS_AT_ONCE].copy()
        # Pad the start of each text with a separator so context does not leak from the previous text.
        for prefix_len in range(1, ORDER):
            idx = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1 - start
            idx = idx[(idx >= 0) & (idx < len(grams))]
            pad_bits = SYMBOL_BITS * (ORDER - prefix_len)
            grams[idx] = grams[idx] >> pad_bits << pad_bits | _GAP << (
                pad_bits - SYMBOL_BITS
            )
        yield grams, (offsets - start).clip(0, len(grams))


@cache
def symbol_table() -> np.ndarray:
    """Map code points to symbols: lowercase the letters, keep accents, and treat everything else as a separator.

    Letters beyond 16 bits are folded into the surrogate range, which contains no characters, and may collide there.
    """
    kinds = character_kinds()
    code_points = np.arange(len(kinds))
    uppercase = np.flatnonzero(kinds == CAPITAL)
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    code_points = np.where(
        code_points >> SYMBOL_BITS, 0xD800 + code_points % 0x800, code_points
    )
    return np.where(
        np.isin(kinds, (SMALL_LETTER, CAPITAL, ACCENT)), code_points, _GAP
    ).astype("<u2")


def _context(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & ((1 << SYMBOL_BITS * (order - 1)) - 1)


def _build_hash_array(keys: np.ndarray, values: np.ndarray) -> HashArray:
    hashes = splitmix64(keys)
    sort_idx = np.argsort(hashes)
    return HashArray(hashes[sort_idx], values[sort_idx].astype(np.float32))
