"""Exact deduplication that handles heavy hitters separately to avoid skew.

Misra-Gries summaries find candidate frequent digests, and one exact aggregation verifies them and
picks the id to keep. That small result is broadcast, so their duplicates are resolved without a shuffle.
Only the remaining digests are shuffled, and none accounts for more than 2 / (counters + 1) of the rows.

Texts are duplicates if they are identical after ASCII lowercasing. Null and empty texts form one group.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct

from basketry.llm.blocks import TextBlock, map_text_blocks
from basketry.sources.scratch import Workspace, materialize

MAX_COUNTERS = 8192


def find_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return doc_id, keep_id (the group's largest id), group_size, kept and the SHA-256 `digest` for each row.

    Repeated rows are counted individually and get the same `kept` value. Null ids rank lowest.
    """
    digests = materialize(
        docs.select("doc_id", text_digest("text").alias("digest")), "digests"
    )
    joined = digests.join(broadcast(heavy_hitters(digests, counters)), "digest", "left")
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved = joined.filter("group_size IS NOT NULL").unionByName(infrequent)
    return resolved.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest doc_id per group, even if that row repeats."""
    digest = text_digest("text").alias("digest")
    with Workspace(docs.sparkSession, "digests") as workspace:
        frequent = heavy_hitters(
            workspace.materialize(docs.select("doc_id", digest)), counters
        )
    joined = docs.select(struct("*").alias("row"), digest).join(
        broadcast(frequent), "digest", "left"
    )
    candidates = joined.filter("group_size IS NULL OR row.doc_id <=> keep_id")
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("row.doc_id"))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def text_digest(text: Column | str) -> Column:
    return map_text_blocks(_sha256, "binary", text)


def heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return (digest, keep_id, group_size) for exactly the digests in more than 2 / (counters + 1) of the rows.

    The merged partition summaries undercount a digest by at most rows / (counters + 1). Every heavy hitter's
    estimate therefore exceeds that error, and at most `counters` estimates can, which bounds both broadcasts.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if summary := misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        ):
            yield pa.record_batch(
                {"digest": list(summary), "at_least": list(summary.values())}
            )

    max_error = digests.count() / (counters + 1)
    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, at_least long"
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .filter(col("at_least") > max_error)
    )
    groups = digests.join(broadcast(candidates), "digest", "left_semi").groupBy(
        "digest"
    )
    verified = groups.agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return materialize(
        verified.filter(col("group_size") > 2 * max_error), "heavy-hitters"
    )


def misra_gries(batches: Iterable[list[bytes]], counters: int) -> Counter:
    """Summarize n values as at most `counters` counts, each underestimated by at most n / (counters + 1)."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            cutoff = sorted(summary.values(), reverse=True)[counters]
            summary = Counter(
                {
                    value: count - cutoff
                    for value, count in summary.items()
                    if count > cutoff
                }
            )
    return summary


def _sha256(block: TextBlock) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text).digest() for text in block.lowered()], pa.binary()
    )
