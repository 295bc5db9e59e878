"""Corpus-level queries, one per operator, each a function of (spark, folder).

The folder contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id, quality) and
`pages.parquet` (page_id, url). Queries that can be expressed in plain SQL come with a DuckDB reference query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from basketry.llm.bpe import encode_and_decode
from basketry.llm.exact_duplicates import find_exact_duplicates
from basketry.llm.language import fit_language_model, identify_languages
from basketry.llm.mixing import MixConfig, plan_mix
from basketry.llm.near_duplicates import find_near_duplicates
from basketry.llm.quality_classifier import fit_quality_model, score_quality
from basketry.llm.quality_rules import evaluate_quality
from basketry.llm.shingles import SimilarityConfig
from basketry.llm.substrings import remove_repeated_passages
from basketry.llm.token_counts import count_tokens
from basketry.llm.url_filter import evaluate_urls
from basketry.llm.vocabulary import Vocabulary, load_vocabulary
from basketry.session import setting_in_bytes
from basketry.sources.raw import repartition_if_small

DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024**2


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size. At Spark's default, text batches dominate memory usage."""
    if setting_in_bytes(spark, _BATCH_SETTING) > _BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    path = f"{folder}/documents.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each document's cleaned text and removed spans."""
    cleaned_df = remove_repeated_passages(read_documents(spark, folder))
    return cleaned_df.selectExpr(
        "doc_id",
        "removed_bytes > 0 AS has_repeat",
        "removed_bytes",
        "removed_spans",
        "text",
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context length of `limit` tokens."""
    counts_df = count_tokens(
        read_documents(spark, folder), load_standard_vocabulary(tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def source_mix(
    spark: SparkSession, folder: str, recipe: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, with its source's size and target."""
    plan_df = plan_mix(read_documents(spark, folder), recipe)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier and score every document, holding out a third of the ids for evaluation."""
    held_out = _assign_fold(3) == 1
    docs = read_documents(spark, folder)
    labels = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored_df = score_quality(docs, fit_quality_model(docs, labels))
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, digest AS text_sha256
FROM digests WINDOW same AS (PARTITION BY digest)
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    duplicates_df = find_exact_duplicates(read_documents(spark, folder))
    return duplicates_df.selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER next, lead(word, 2) OVER next,
                                      lead(word, 3) OVER next, lead(word, 4) OVER next) AS shingle
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 0 OR place + 5 <= n_words),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicates(
    spark: SparkSession, folder: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near duplicates by five-word shingles and flag the document to keep in each cluster."""
    return find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(threshold)
    )


URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    return evaluate_urls(
        spark.read.parquet(f"{folder}/pages.parquet"), BLOCKED_URLS, ALLOWED_URLS
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, its quality probability from the rule votes, and whether it is kept."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(read_documents(spark, folder)).select(
        "doc_id", *metrics, "base_failed", "kept", "quality"
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparison with another tokenizer."""
    encoded_df = encode_and_decode(
        read_documents(spark, folder), load_standard_vocabulary(tokenizer_dir)
    )
    return with_token_digests(encoded_df).drop("token_ids")


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 digests of the comma-joined ids and the decoded text, dropping the text."""
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag poor matches as rejected, holding out a fifth of the ids."""
    held_out = _assign_fold(5) == 0
    docs = read_documents(spark, folder)
    scored_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    ).withColumn("held_out", held_out)
    return scored_df.selectExpr(
        "doc_id",
        "held_out",
        "closest AS lang_pred",
        "probability AS score",
        "language != closest AS rejected",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
