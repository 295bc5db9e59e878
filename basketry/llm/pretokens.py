r"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

Special tokens are extracted first. The remaining text is split equivalently to the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on neighbouring characters, so splitting is vectorized over a whole block.
"""

import re
import sys
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, pre_tokenizers

from basketry.llm.blocks import TextBlock

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    def __init__(self, special_tokens: Sequence[bytes]):
        self._classes = _character_classes()
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )

    def distinct(self, block: TextBlock) -> tuple[TextBlock, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, the dictionary index of each occurrence, and per-text occurrence offsets."""
        boundaries = self.cuts(block)
        encoded = TextBlock(block.data, boundaries).to_arrow().dictionary_encode()
        return (
            TextBlock.of(encoded.dictionary),
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, block.offsets),
        )

    def cuts(self, block: TextBlock) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the block's end offset."""
        code_points, offsets = block.code_points()
        byte_offsets = np.flatnonzero(np.append(block.data & 0xC0 != 0x80, True))
        special_spans = np.searchsorted(byte_offsets, self._special_spans(block))
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True

        classes = self._classes[code_points]
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before other text. A plain space attaches to the next pre-token.
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + step]]
                matches = matches[code_points[matches + step] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return byte_offsets[np.flatnonzero(is_boundary)]

    def _special_spans(self, block: TextBlock) -> np.ndarray:
        texts = zip(block.offsets.tolist(), block)
        spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in texts
            for match in self._special.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _character_classes() -> np.ndarray:
    """Classify every code point using the `tokenizers` library, whose Unicode version differs from Python's."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    chunk_size = 0x800
    patterns = {_LETTER: r"\P{L}+", _NUMBER: r"\P{N}+", _SPACE: r"\S+"}
    splitters = {
        char_class: pre_tokenizers.Split(Regex(pattern), "removed")
        for char_class, pattern in patterns.items()
    }
    for chunk_start in set(range(0, len(classes), chunk_size)) - {0xD800}:
        text = (
            np.arange(chunk_start, chunk_start + chunk_size, dtype="<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        for char_class, splitter in splitters.items():
            for _, (start, end) in splitter.pre_tokenize_str(text):
                classes[chunk_start + start : chunk_start + end] = char_class
    return classes
