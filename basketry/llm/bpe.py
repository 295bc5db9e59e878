"""Byte-level BPE: speculative encoding with verification, and decoding.

Greedy longest matching proposes the tokens of each pre-token. A token sequence equals the standard BPE
output if and only if each token and each adjacent pair encodes to itself (Berglund and van der Merwe,
2023). All pairs are checked in one vectorized pass, and pre-tokens that fail fall back to standard merging.
So do the rare pre-tokens over 64 bytes, for which speculation almost never succeeds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from basketry.llm.arrays import (
    IntMap,
    list_array,
    lengths_to_offsets,
    segment_ids,
    struct_array,
    segment_sums,
)
from basketry.llm.blocks import TextBlock, map_text_blocks
from basketry.llm.vocabulary import (
    NO_MERGE,
    NO_TOKEN,
    SHORT_BYTES,
    TOKEN_BLOCK_BYTES,
    Vocabulary,
)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id, token_ids and the `decoded` text for every row, regardless of its id, in one pass.

    Null or empty text has no tokens and decodes to an empty string.
    """
    encoder = BpeEncoder(vocabulary)

    def round_trip(block: TextBlock) -> pa.Array:
        ids = encoder.encode(block)
        return struct_array(
            token_ids=ids, decoded=decode_token_lists(ids, vocabulary.spellings)
        )

    result = map_text_blocks(
        round_trip,
        "token_ids array<int>, decoded string",
        "text",
        block_bytes=TOKEN_BLOCK_BYTES,
    )
    return docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Special tokens in the text are recognized, but none are added."""
    return map_text_blocks(
        BpeEncoder(vocabulary).encode, "array<int>", text, block_bytes=TOKEN_BLOCK_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
    token_bytes = vocabulary.spellings

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (decode_token_lists(batch, token_bytes) for batch in batches)

    return decode_ids(ids)


def decode_token_lists(token_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = token_lists.flatten().fill_null(NO_TOKEN).to_numpy()
    is_valid = (ids >= 0) & (ids < len(token_bytes))
    counts = segment_sums(
        is_valid,
        lengths_to_offsets(pc.list_value_length(token_lists).fill_null(0).to_numpy()),
    )
    pieces = TextBlock.of(token_bytes.take(ids[is_valid]))
    texts = TextBlock(pieces.data, pieces.offsets[lengths_to_offsets(counts)])
    return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


class BpeEncoder:
    """A BPE encoder backed by a byte trie of the tokens that encode to themselves, as no others can be valid."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        edges, token_by_node = {}, {}
        for token, token_bytes in enumerate(vocabulary.spellings.to_pylist()):
            if vocabulary.is_whole[token]:
                node = 0
                for byte in token_bytes:
                    node = edges.setdefault(node << 8 | byte, len(edges) + 1)
                token_by_node[node] = token
        self._edges = IntMap(edges, default=0)
        self._token_at = np.full(len(edges) + 1, NO_TOKEN)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def encode(self, block: TextBlock) -> pa.ListArray:
        pre_tokens, occurrences, offsets = self._vocabulary.pre_tokenizer.distinct(
            block
        )
        slots = self.propose(pre_tokens)
        self._vocabulary.merge(
            pre_tokens, np.flatnonzero(~self.verify(pre_tokens, slots)), slots
        )
        has_token = slots != NO_TOKEN
        encoded = list_array(
            slots[has_token].astype(np.int32),
            lengths_to_offsets(segment_sums(has_token, pre_tokens.offsets)),
        ).take(occurrences)
        return list_array(encoded.values, encoded.offsets.to_numpy()[offsets])

    def propose(self, pre_tokens: TextBlock) -> np.ndarray:
        """Tokenize short pre-tokens by greedy left-to-right longest match, storing each id in its first byte's slot."""
        slots = np.full(len(pre_tokens.data), NO_TOKEN)
        is_short = np.diff(pre_tokens.offsets) <= SHORT_BYTES
        starts = pre_tokens.offsets[:-1][is_short]
        ends = pre_tokens.offsets[1:][is_short]
        while len(starts):
            match_ends = starts.copy()
            active = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            positions = starts
            while len(active):
                nodes = self._edges[nodes << 8 | pre_tokens.data[positions]]
                positions = positions + 1
                tokens = self._token_at[nodes]
                hits = np.flatnonzero(tokens != NO_TOKEN)
                slots[starts[active[hits]]], match_ends[active[hits]] = (
                    tokens[hits],
                    positions[hits],
                )
                extendable = np.flatnonzero((nodes > 0) & (positions < ends[active]))
                active = active[extendable]
                nodes = nodes[extendable]
                positions = positions[extendable]
            unfinished = match_ends < ends
            starts = match_ends[unfinished]
            ends = ends[unfinished]
        return slots

    def verify(self, pre_tokens: TextBlock, slots: np.ndarray) -> np.ndarray:
        """Return a mask of the pre-tokens that have a proposal in which all adjacent tokens are compatible."""
        has_token = slots != NO_TOKEN
        counts = segment_sums(has_token, pre_tokens.offsets)
        tokens = slots[has_token]
        pre_token_ids = segment_ids(lengths_to_offsets(counts))
        pairs = np.flatnonzero(pre_token_ids[1:] == pre_token_ids[:-1])
        is_valid = counts > 0
        is_valid[
            pre_token_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        ] = False
        return is_valid

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs that encode to themselves.

        Undoes the merges that produced both tokens in reverse rank order. At every step, the two subtokens
        at the boundary must not have a merge that takes priority over the one just undone.
        """
        vocabulary = self._vocabulary
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE)
        while len(pairs):
            has_conflict = vocabulary.rank(left, right) < rank_limit
            is_valid[pairs[has_conflict]] = False
            left_rank = vocabulary.made_at[left]
            right_rank = vocabulary.made_at[right]
            split_left = left_rank > right_rank
            # Ties go to the leftmost merge, so a boundary merge also precedes an equal-rank merge on the right.
            rank_limit = np.where(split_left, left_rank, right_rank + 1)
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            )
            pairs = pairs[active]
            rank_limit = rank_limit[active]
            split_left = split_left[active]
            left = np.where(
                split_left, vocabulary.right[left_rank[active]], left[active]
            )
            right = np.where(
                split_left, right[active], vocabulary.left[right_rank[active]]
            )
        return is_valid
