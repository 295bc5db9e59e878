"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and encode.

Each stage is a function of (spark, docs, sf_dir) and consumes the full output of the previous stage. All but
the last preserve their input columns, regardless of column names. Empty input produces empty output,
and texts of any length are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.bpe import encode_and_decode
from basketry.llm.exact_duplicates import drop_exact_duplicates
from basketry.llm.mixing import mix_sources
from basketry.llm.near_duplicates import drop_near_duplicates
from basketry.llm.quality_rules import drop_low_quality
from basketry.llm.queries import (
    DEFAULT_MIX_CONFIG,
    read_documents,
    load_standard_vocabulary,
    limit_arrow_batch_size,
    with_token_digests,
)
from basketry.sources.scratch import Workspace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Each row is evaluated independently."""
    return drop_low_quality(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row with the largest id, even among fully identical rows."""
    limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (similarity threshold 0.8). Rows with no id or no words are kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, reaches its target share of words."""
    return mix_sources(docs, DEFAULT_MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens, digests of the token ids and decoded text, and token_ids for every row, including duplicates."""
    limit_arrow_batch_size(spark)
    return with_token_digests(encode_and_decode(docs, load_standard_vocabulary()))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir`.

    Each stage's output is written as Parquet under `spark.checkpoint.dir`, so losing an executor recomputes only
    part of one stage. Intermediate output is deleted as soon as the next stage's output is written.
    """
    (_, first_stage), *middle_stages, (last_stage_name, last_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        docs = workspace.materialize(
            first_stage(spark, read_documents(spark, sf_dir), sf_dir)
        )
        for _, stage in middle_stages:
            docs, previous_docs = (
                workspace.materialize(stage(spark, docs, sf_dir)),
                docs,
            )
            workspace.discard(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_stage_name)
