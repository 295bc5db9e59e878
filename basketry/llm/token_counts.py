"""Exact token counting without materializing token sequences.

When a vocabulary is loaded, BPE is run on each of its entries to check whether it encodes to a single token.
A pre-token that matches such an entry takes a fast path and counts as 1. Only the others are merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from basketry.llm.arrays import segment_sums
from basketry.llm.blocks import TextBlock, map_text_blocks, whole_text
from basketry.llm.vocabulary import NO_TOKEN, TOKEN_BLOCK_BYTES, Vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for every row, regardless of id. Both counts are 0 for null or empty text."""
    n_bytes = octet_length(whole_text("text")).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    )


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the token count of a text. No special tokens are added, and any in the text count as one token each."""
    single_tokens = vocabulary.spellings.filter(vocabulary.is_whole)

    def count_block_tokens(block: TextBlock) -> pa.Array:
        pre_tokens, inverse_indices, offsets = vocabulary.pre_tokenizer.distinct(block)
        is_single_token = pc.is_in(pre_tokens.to_arrow(), single_tokens).to_numpy(
            zero_copy_only=False
        )
        slots = np.full(len(pre_tokens.data), NO_TOKEN)
        vocabulary.merge(pre_tokens, np.flatnonzero(~is_single_token), slots)
        n_tokens = is_single_token + segment_sums(slots != NO_TOKEN, pre_tokens.offsets)
        return pa.array(segment_sums(n_tokens[inverse_indices], offsets))

    return map_text_blocks(
        count_block_tokens, "long", text, block_bytes=TOKEN_BLOCK_BYTES
    )
