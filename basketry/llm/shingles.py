"""Word shingling and exact Jaccard comparison of shingle sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from basketry.llm.arrays import (
    GOLDEN_RATIO,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from basketry.llm.blocks import TextBlock, map_text_blocks


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criterion: the Jaccard similarity of two texts' shingle sets is at least `threshold`.

    A shingle is `shingle_words` consecutive ASCII-lowercased words, stored as a 64-bit hash.
    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle must have a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def sets(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, along with the per-text offsets."""
        words = block.words()
        n_words = np.diff(words.offsets)
        padded_lengths = np.where(
            n_words > 0, np.maximum(n_words, self.shingle_words), 0
        )
        starts = lengths_to_offsets(padded_lengths)
        padded_hashes = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], n_words)] = (
            block.lowered().word_hashes(words)
        )
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            window_hashes *= GOLDEN_RATIO
            window_hashes += padded_hashes[shift : shift + len(window_hashes)]

        counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        shingles = splitmix64(window_hashes[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles, offsets)
        return shingles[distinct_mask], lengths_to_offsets(
            segment_sums(distinct_mask, offsets)
        )

    def holds(self, left_text: Column | str, right_text: Column | str) -> Column:
        """Return a boolean column that is true for near duplicates, based on their full shingle sets."""
        numerator, denominator = self.ratio

        def compare_sets(*blocks: TextBlock) -> pa.Array:
            (left_shingles, left_offsets), (right_shingles, right_offsets) = map(
                self.sets, blocks
            )
            pairs = zip(
                np.split(left_shingles, left_offsets[1:-1]),
                np.split(right_shingles, right_offsets[1:-1]),
            )
            intersection_sizes = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            union_sizes = (
                np.diff(left_offsets) + np.diff(right_offsets) - intersection_sizes
            )
            return pa.array(
                (intersection_sizes > 0)
                & (denominator * intersection_sizes >= numerator * union_sizes)
            )

        return map_text_blocks(compare_sets, "boolean", left_text, right_text)
