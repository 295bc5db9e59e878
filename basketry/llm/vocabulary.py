"""Byte-level BPE vocabulary loading and exact merging."""

import heapq
import json
from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from basketry.llm.arrays import IntMap, lengths_to_offsets, concat_ranges, segment_sums
from basketry.llm.blocks import TextBlock
from basketry.llm.pretokens import PreTokenizer

NO_MERGE = (1 << 31) - 1
NO_TOKEN = -1

# Pre-tokens up to this size are processed together in vectorized steps. Longer ones are processed individually.
SHORT_BYTES = 64

# Use larger blocks than usual, because each distinct pre-token is encoded only once per block.
TOKEN_BLOCK_BYTES = 2 * 1024**2


class Vocabulary:
    """A BPE vocabulary: token bytes by id, (left, right, result) merges by rank, and special token ids.

    The tokens for a block of pre-tokens are stored in a *slots* array with one entry per byte: the id of
    the token that starts at that byte, or NO_TOKEN.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int, int]],
        special_ids: Sequence[int],
    ):
        self.spellings = pa.array(tokens, pa.large_binary())
        self.pre_tokenizer = PreTokenizer(
            [tokens[token_id] for token_id in special_ids]
        )
        self.left, self.right, self.result = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self.made_at = np.full(len(tokens), -1)
        self.made_at[self.result] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(self.made_at[self.left], self.made_at[self.right])
        if np.any(self.made_at[self.result] != ranks) or np.any(
            max_input_ranks >= ranks
        ):
            raise ValueError(
                "Every token must come from one merge, later than those that make its parts"
            )
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._byte_ids = np.array([token_to_id[bytes([value])] for value in range(256)])
        self._ranks = IntMap(
            dict(zip((self.left << 32 | self.right).tolist(), ranks.tolist())), NO_MERGE
        )

        # A vocabulary entry does not necessarily encode to a single token, so run the merges on each one to check.
        vocab_block = TextBlock.of(self.spellings)
        slots = np.full(len(vocab_block.data), NO_TOKEN)
        self.merge(vocab_block, np.flatnonzero(np.diff(vocab_block.offsets)), slots)
        self.is_whole = segment_sums(slots != NO_TOKEN, vocab_block.offsets) == 1
        self.is_whole[list(special_ids)] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or NO_MERGE if it has none."""
        return self._ranks[left << 32 | right]

    def merge(
        self, pre_tokens: TextBlock, indices: np.ndarray, slots: np.ndarray
    ) -> None:
        """Merge the pre-tokens at `indices`, filling `slots` in place. Lowest rank merges first, leftmost on ties."""
        starts = pre_tokens.offsets[indices]
        lengths = np.diff(pre_tokens.offsets)[indices]
        is_short = lengths <= SHORT_BYTES
        for start, end in zip(starts[~is_short], (starts + lengths)[~is_short]):
            slots[start:end] = self._merge_long(
                self._byte_ids[pre_tokens.data[start:end]].tolist()
            )

        lengths = lengths[is_short]
        positions = concat_ranges(starts[is_short], lengths)
        offsets = lengths_to_offsets(lengths)
        tokens = slots[positions] = self._byte_ids[pre_tokens.data[positions]]
        ranks = self.rank(tokens, np.roll(tokens, -1))
        while len(lengths):
            ranks[offsets[1:] - 1] = NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_merges >> 32 != NO_MERGE
            merge_idx = best_merges[can_merge] & 0xFFFFFFFF
            tokens[merge_idx] = slots[positions[merge_idx]] = self.result[
                ranks[merge_idx]
            ]
            slots[positions[merge_idx + 1]] = NO_TOKEN

            keep = np.repeat(can_merge, lengths)
            keep[merge_idx + 1] = False
            keep = np.flatnonzero(keep)
            relative_idx = merge_idx - offsets[:-1][can_merge]
            tokens = tokens[keep]
            positions = positions[keep]
            ranks = ranks[keep]
            lengths = lengths[can_merge] - 1
            offsets = lengths_to_offsets(lengths)
            for pair_idx in (
                offsets[:-1] + relative_idx - 1,
                offsets[:-1] + relative_idx,
            ):
                ranks[pair_idx] = self.rank(
                    tokens[pair_idx], tokens[np.minimum(pair_idx + 1, len(tokens) - 1)]
                )

    def _merge_long(self, slots: list[int]) -> list[int]:
        """Apply the same merges as `merge` to a single pre-token in O(n log n), using a heap and a linked list."""
        length, pair_ranks = len(slots), self._pairs
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 2))
        slots = [*slots, NO_TOKEN]
        heap = [
            (pair_ranks[pair], pos)
            for pos, pair in enumerate(zip(slots, slots[1:]))
            if pair in pair_ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if pair_ranks.get((slots[pos], slots[next_pos[pos]])) != rank:
                continue
            slots[pos], slots[next_pos[pos]] = int(self.result[rank]), NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := pair_ranks.get((slots[left], slots[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return slots[:length]

    @cached_property
    def _pairs(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(zip(self.left.tolist(), self.right.tolist()))
        }


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in the `tokenizers` library's format. The file is only needed on the driver."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if unsupported := [
        feature for feature, used in _check_unsupported_features(config).items() if used
    ]:
        raise ValueError(
            f"{path} is not plain byte-level BPE: it has {', '.join(unsupported)}"
        )
    vocab = config["model"]["vocab"]
    char_to_byte = _unicode_to_bytes()
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    tokens = {
        idx: bytes(char_to_byte[char] for char in text)
        for text, idx in vocab.items()
        if idx not in added_tokens
    }
    tokens |= added_tokens
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return Vocabulary(
        [tokens.get(idx, b"") for idx in range(max(tokens) + 1)],
        merges,
        list(added_tokens),
    )


def _check_unsupported_features(config: Mapping) -> dict[str, bool]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return {
        "another model": model.get("type") != "BPE",
        "a normalizer": bool(config.get("normalizer")),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": bool(pre_tokenizer.get("add_prefix_space")),
        "special tokens that are very long or depend on their surroundings": any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or len(token["content"].encode()) > SHORT_BYTES
            for token in config["added_tokens"]
        ),
        **{option: bool(model.get(option)) for option in options},
    }


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes are stored as is, the rest in order from U+0100."""
    visible = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    remapped = [value for value in range(256) if value not in visible]
    return {chr(value): value for value in visible} | {
        chr(256 + idx): value for idx, value in enumerate(remapped)
    }
