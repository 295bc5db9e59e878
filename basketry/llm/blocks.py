"""Texts inside a task: Arrow batches, cut into blocks small enough to work on as plain arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from basketry.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

BLOCK_BYTES = 512 * 1024

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Where words start and end in a block's bytes, and the offsets of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBlock:
    """The UTF-8 bytes of several texts, one after the other."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """A view of an Arrow array of strings or bytes without nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[memoryview]:
        data = memoryview(self.data)
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> Self:
        """The texts with A to Z in lower case, and every other character as it is."""
        capitals = self.data - np.uint8(ord("A")) < 26
        return type(self)(
            self.data + capitals.view(np.uint8) * np.uint8(32), self.offsets
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """All characters, and the offsets of each text's."""
        points = np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return points, self.offsets - np.searchsorted(continuations, self.offsets)

    def lines(self) -> tuple[Self, np.ndarray]:
        """All lines, with their line feeds, as texts of their own, and the offsets of each text's."""
        feeds = np.flatnonzero(self.data == ord("\n"))
        lines = type(self)(
            self.data, np.sort(np.concatenate([self.offsets, feeds + 1]))
        )
        return lines, np.searchsorted(feeds, self.offsets) + np.arange(
            len(self.offsets)
        )

    def words(self) -> Words:
        in_word = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        continues = np.zeros(len(in_word) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        return Words(
            starts,
            np.flatnonzero(in_word & ~continues[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def word_hashes(self, words: Words) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        reads = (words.ends - words.starts + 7) >> 3
        places = np.repeat(words.starts, reads) + 8 * concat_ranges(0, reads)
        left = np.repeat(words.ends, reads) - places
        eights = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        values = eights[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return segment_sums(
            splitmix64(values + left.view(np.uint64) * 0xD6E8FEB86659FD93),
            lengths_to_offsets(reads),
            np.uint64,
        )


def whole_text(text: Column | str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_blocks(
    *columns: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[TextBlock, ...]]:
    """Cut parallel text columns into runs of rows of at most `block_bytes`, or of one longer row."""
    offsets = sum(TextBlock.of(column).offsets for column in columns)
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1,
            np.searchsorted(offsets, offsets[first] + block_bytes, "right") - 1,
        )
        yield tuple(TextBlock.of(column[first:end]) for column in columns)
        first = end


def map_text_blocks(
    compute: Callable[..., pa.Array],
    returns: str,
    *texts: Column | str,
    block_bytes: int = BLOCK_BYTES
) -> Column:
    """The column that `compute` gives, one value per row, from a block of each of the text columns."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for blocks in iter_text_blocks(*batch.flatten(), block_bytes=block_bytes):
                yield compute(*blocks)

    run.__name__ = compute.__name__.strip("_")
    return arrow_udf(run, returns)(struct(*map(whole_text, texts)))
