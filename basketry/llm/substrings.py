"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text. In every window of `chunk_words` consecutive word ends, the
one with the minimum hash becomes a chunk boundary. Boundaries depend only on nearby words, so an insertion
shifts only the boundaries around it, and no chunk is longer than `chunk_words`.

Chunks are deduplicated by digest. Short word sequences recur by chance in any large corpus, so a chunk's
digest extends over the following chunks until it covers at least `match_words` words; with `match_words=1`
it covers only the chunk itself. This gives two guarantees:

- Any removed text is part of a sequence of at least `match_words` words that occurs earlier, byte for byte.
- A repeated passage of `match_words + 2 * chunk_words + 3` words (51 by default) is always detected.
  The few words at its edges that share a chunk with other text are retained.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, rank

from basketry.llm.arrays import splitmix64, segment_ids
from basketry.llm.blocks import TextBlock, Words, iter_text_blocks, whole_text

CHUNK_WORDS = 10
MATCH_WORDS = 28

_GEAR_TABLE = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
_GEAR_SHIFT = 4

_MERGED_SPANS_EXPR = """zip_with(
    filter(found, (span, i) -> i = 0 OR span.start > found[i - 1].end),
    filter(found, (span, i) -> i = size(found) - 1 OR span.end < found[i + 1].start),
    (first, last) -> named_struct('start', first.start, 'end', last.end))"""
_TEXT_BETWEEN_SPANS_EXPR = """array_join(zip_with(
    array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
    (start, end) -> CAST(substring(bytes, start + 1, end - start) AS STRING)), '')"""


def remove_repeated_passages(
    docs: DataFrame, chunk_words: int = CHUNK_WORDS, match_words: int = MATCH_WORDS
) -> DataFrame:
    """Return doc_id, the deduplicated `text`, removed_bytes and removed_spans (byte ranges [start, end)) per row.

    The first occurrence of a passage is retained, ordering by document id (nulls last) and then by position.
    Duplicate rows are treated as one document and get the same result. A text with fewer than
    `match_words` words is never changed, and a null text becomes an empty string.
    """
    if min(chunk_words, match_words) < 1:
        raise ValueError("chunk_words and match_words must be positive")
    texts = docs.select(col("doc_id").cast("long"), whole_text("text").alias("text"))
    texts = texts.withColumn("version", F.hash("text"))
    duplicates_by_doc = _find_repeated_chunks(texts, chunk_words, match_words).groupBy(
        "doc_id", "version"
    )
    raw_spans = duplicates_by_doc.agg(
        expr("sort_array(collect_set(struct(start, end))) AS found")
    )
    merged_spans = raw_spans.selectExpr(
        "doc_id AS owner", "version AS owner_version", f"{_MERGED_SPANS_EXPR} AS spans"
    )
    binary_df = texts.selectExpr("doc_id", "version", "CAST(text AS BINARY) AS bytes")
    return binary_df.join(
        merged_spans, expr("doc_id <=> owner AND version = owner_version"), "left"
    ).selectExpr(
        "doc_id",
        f"IF(spans IS NULL, CAST(bytes AS STRING), {_TEXT_BETWEEN_SPANS_EXPR}) AS text",
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS removed_bytes",
        "coalesce(spans, array()) AS removed_spans",
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash `hash = (hash << 4) + GEAR[byte]` at each byte, over an eight-byte window."""
    hashes = _GEAR_TABLE[data]
    for lag in (1, 2, 4):
        hashes[lag:] += hashes[:-lag] << (_GEAR_SHIFT * lag)
    return hashes


def find_chunk_ends(block: TextBlock, words: Words, chunk_words: int) -> np.ndarray:
    """Return the sorted indices of the words that end a chunk, always including each text's last word."""
    text_ids = segment_ids(words.offsets)
    # Pad between texts with zero bytes so the rolling hash does not carry over from one text to the next.
    hashes = gear_hashes(np.insert(block.data, np.repeat(block.offsets[:-1], 8), 0))
    keys = hashes[words.ends + 8 * text_ids + 7].astype(np.int64) << 31 | np.arange(
        len(text_ids)
    )
    n_windows = max(len(keys) - chunk_words + 1, 0)
    min_keys = keys[:n_windows].copy()
    for shift in range(1, chunk_words):
        np.minimum(min_keys, keys[shift : shift + n_windows], out=min_keys)
    is_boundary = np.zeros(len(keys), bool)
    is_boundary[
        min_keys[text_ids[:n_windows] == text_ids[chunk_words - 1 :]] & 0x7FFFFFFF
    ] = True
    is_boundary[words.offsets[words.offsets > 0] - 1] = True
    return np.flatnonzero(is_boundary)


def _find_repeated_chunks(
    texts: DataFrame, chunk_words: int, match_words: int
) -> DataFrame:
    """Return the byte ranges whose digest occurs earlier in the corpus.

    Duplicates within an Arrow batch are flagged locally and salted with their document's key for the shuffle.
    This limits skew: however frequent a passage is, its unsalted digest gets at most one row per batch.
    Sorting within partitions first also makes the batches deterministic if a task is retried after executor loss.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_keys = list(
                zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist())
            )
            deduplicated = batch.filter(
                [key != prev_key for key, prev_key in zip(doc_keys, [None, *doc_keys])]
            )
            yield _hash_chunks(deduplicated, chunk_words, match_words)

    schema = "doc_id long, version int, start int, end int, digest long, digest_tail int, seen boolean"
    sort_cols = [asc_nulls_last("doc_id"), "version"]
    chunks = texts.sortWithinPartitions(*sort_cols).mapInArrow(hash_batches, schema)
    window = Window.partitionBy(
        "digest", "digest_tail", expr("IF(seen, hash(doc_id, version), NULL)")
    )
    return chunks.withColumn(
        "place", rank().over(window.orderBy(*sort_cols, "start"))
    ).filter("seen OR place > 1")


def _hash_chunks(
    batch: pa.RecordBatch, chunk_words: int, match_words: int
) -> pa.RecordBatch:
    """Compute 96-bit chunk digests and flag those seen earlier in the batch, which must be in corpus order."""
    spans, digests, row_offset = [], [], 0
    for (block,) in iter_text_blocks(batch["text"]):
        text_ids, starts, ends = _get_match_ranges(block, chunk_words, match_words)
        data = block.data.tobytes()
        digests.append(
            b"".join(
                [
                    xxhash.xxh3_128_digest(data[a:b])
                    for a, b in zip(starts.tolist(), ends.tolist())
                ]
            )
        )
        spans.append(
            [
                text_ids + row_offset,
                starts - block.offsets[text_ids],
                ends - block.offsets[text_ids],
            ]
        )
        row_offset += len(block)
    row_indices, starts, ends = np.concatenate(spans, axis=1).astype(np.int32)
    heads, tails = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T

    _, first_indices, group_ids = np.unique(
        heads, return_index=True, return_inverse=True
    )
    seen = (first_indices[group_ids] < np.arange(len(heads))) & (
        tails[first_indices[group_ids]] == tails
    )
    doc_keys = {name: batch[name].take(row_indices) for name in ("doc_id", "version")}
    return pa.record_batch(
        {
            **doc_keys,
            "start": starts,
            "end": ends,
            "digest": heads,
            "digest_tail": tails.astype(np.int32),
            "seen": seen,
        }
    )


def _get_match_ranges(
    block: TextBlock, chunk_words: int, match_words: int
) -> tuple[np.ndarray, ...]:
    """Return (text index, start, end) for each chunk, extended over later chunks to at least `match_words` words."""
    words = block.words()
    boundaries = np.concatenate([[0], find_chunk_ends(block, words, chunk_words) + 1])
    text_ids = np.searchsorted(words.offsets, boundaries[:-1], "right") - 1
    has_min_words = boundaries[:-1] + match_words <= words.offsets[text_ids + 1]
    text_ids = text_ids[has_min_words]
    first = boundaries[:-1][has_min_words]
    stop = boundaries[np.searchsorted(boundaries, first + match_words)]

    # Trailing chunks are too short for their own digest, so add a copy of the text's last range that covers them.
    has_tail = (np.diff(text_ids, append=-1) != 0) & (
        stop < words.offsets[text_ids + 1]
    )
    stop = np.concatenate([stop, words.offsets[text_ids[has_tail] + 1]])
    text_ids = np.concatenate([text_ids, text_ids[has_tail]])
    first = np.concatenate([first, first[has_tail]])
    starts = np.where(
        first == words.offsets[text_ids], words.starts[first], words.ends[first - 1]
    )
    order = np.argsort(starts, kind="stable")
    return text_ids[order], starts[order], words.ends[stop - 1][order]
