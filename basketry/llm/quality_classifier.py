"""Document quality scoring with a line-level classifier.

A linear-chain conditional random field (CRF) labels each line good or bad based on its own features and
the features and labels of its two neighbours. The document score is the length-weighted mean of the
lines' forward-backward marginals. A clean footer therefore cannot outweigh a low-quality page, and the
marginals identify which lines are low quality.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, size, xxhash64

from basketry.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    struct_array,
    segment_sums,
)
from basketry.llm.blocks import TextBlock, map_text_blocks
from basketry.llm.characters import CAPITAL, FULL_STOP, KINDS, SPACE, character_kinds
from basketry.llm.crf import LinearChainCRF, fit_crf
from basketry.sources.scratch import Workspace

log = logging.getLogger(__name__)

# A line in a bad document can be relabelled as good for training if its standalone score exceeds this threshold.
_HIGH_QUALITY_THRESHOLD = 0.8


class LineFeatures(NamedTuple):
    """Features, lengths and per-text offsets for lines containing at least one word."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class QualityModel(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    chain: LinearChainCRF

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        scaled = (lines.features - self.centre) / self.spread
        return self.chain.marginals(
            _with_neighbour_features(scaled, lines.offsets), lines.offsets
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row using only its text, returning doc_id, a `score` in [0, 1] and `line_scores`.

    `line_scores` holds each line's probability of being good, or null for lines with no words.
    Texts with no words score 0.
    """
    kind_lookup = character_kinds()

    def score(block: TextBlock) -> pa.Array:
        lines, has_word, all_offsets = extract_line_features(block, kind_lookup)
        marginals = model.marginals(lines)
        doc_scores = segment_sums(
            marginals * lines.lengths, lines.offsets, float
        ) / np.maximum(segment_sums(lines.lengths, lines.offsets), 1)
        line_scores = np.zeros(len(has_word), np.float32)
        line_scores[has_word] = marginals
        return struct_array(
            score=doc_scores.clip(0, 1),
            line_scores=list_array(pa.array(line_scores, mask=~has_word), all_offsets),
        )

    scores_col = map_text_blocks(
        score, "score double, line_scores array<float>", "text"
    )
    return docs.select("doc_id", scores_col.alias("scored")).select(
        "doc_id", "scored.*"
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 100_000,
    penalty: float = 3.0,
) -> QualityModel:
    """Train a quality model from `labels`, which maps doc_id to a `label` (1 for good, 0 for bad).

    Whole documents are sampled by id hash until `max_documents` or `max_lines` is reached, and only the
    sample's line features are collected to the driver. Null ids, other label values and texts with no words
    are ignored. Duplicate rows count once, and conflicting labels resolve to the lower value.
    With no training data, every text containing a word scores 0.5.

    Lines inherit their document's label. Bad documents can still have clean headers and footers, so lines
    with a high standalone score are relabelled as good, unless they make up most of the document.
    """
    lines, doc_labels = _sample_training_data(docs, labels, max_documents, max_lines)
    log.info(
        "Training on %d documents, %d of them good", len(doc_labels), doc_labels.sum()
    )
    if len(set(doc_labels)) < 2:
        log.warning(
            "The quality labels lack good or bad documents, so the scores cannot tell them apart"
        )
    n_lines = max(len(lines.lengths), 1)
    mean = lines.features.sum(axis=0, dtype=float) / n_lines
    scale = np.sqrt(((lines.features - mean) ** 2).sum(axis=0) / n_lines) + 0.05
    scaled = (lines.features - mean) / scale
    line_labels = doc_labels[segment_ids(lines.offsets)]

    standalone_features = np.column_stack([scaled, np.ones(len(line_labels))])
    singleton_offsets = np.arange(len(line_labels) + 1)
    is_high_quality = (
        fit_crf(standalone_features, line_labels, singleton_offsets, penalty).marginals(
            standalone_features, singleton_offsets
        )
        > _HIGH_QUALITY_THRESHOLD
    )
    is_mostly_low_quality = 2 * segment_sums(
        is_high_quality * lines.lengths, lines.offsets
    ) < segment_sums(lines.lengths, lines.offsets)
    line_labels = line_labels | (
        is_high_quality & is_mostly_low_quality[segment_ids(lines.offsets)]
    )
    crf = fit_crf(
        _with_neighbour_features(scaled, lines.offsets),
        line_labels,
        lines.offsets,
        penalty,
    )
    return QualityModel(mean, scale, crf)


def extract_line_features(
    block: TextBlock, kind_lookup: np.ndarray
) -> tuple[LineFeatures, np.ndarray, np.ndarray]:
    """Return features for lines containing a word, a mask selecting those lines, and per-text offsets of all lines."""
    all_lines, all_offsets = block.lines()
    words, (code_points, char_offsets) = all_lines.words(), all_lines.code_points()
    char_kinds = kind_lookup[code_points]
    has_word = np.diff(words.offsets) > 0
    kind_counts = np.column_stack(
        [segment_sums(char_kinds == kind, char_offsets, np.int32) for kind in KINDS]
    )[has_word]
    lengths = kind_counts.sum(axis=1)
    # Padding keeps the lookups in bounds when a line's only word is a non-ASCII space.
    non_space_indices = np.concatenate(
        [[0], np.flatnonzero(char_kinds != SPACE), [len(code_points) - 1]]
    )
    first_kind = char_kinds[
        non_space_indices[
            np.searchsorted(non_space_indices, char_offsets[:-1][has_word])
        ]
    ]
    last_kind = char_kinds[
        non_space_indices[
            np.searchsorted(non_space_indices[:-1], char_offsets[1:][has_word]) - 1
        ]
    ]
    has_non_space = kind_counts[:, SPACE] < lengths

    hashes = all_lines.lowered().word_hashes(words)
    word_bytes = words.ends - words.starts
    n_words = np.diff(words.offsets)[has_word]
    word_offsets = lengths_to_offsets(n_words)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[word_offsets[:-1]] = 0
    word_counts = [
        n_words - segment_sums(run_start_mask(hashes, word_offsets), word_offsets),
        n_words - _count_distinct(hashes, word_offsets),
        n_words - _count_distinct(hashes + 3 * prev_hashes, word_offsets),
        segment_sums(word_bytes == 1, word_offsets),
        segment_sums((word_bytes == 2) | (word_bytes == 3), word_offsets),
        segment_sums(word_bytes > 20, word_offsets),
    ]
    features = np.column_stack(
        [
            np.log(n_words),
            np.log(lengths / n_words),
            np.sqrt(kind_counts / lengths[:, None]),
            np.sqrt(np.column_stack(word_counts) / (n_words[:, None] + 2)),
            has_non_space & (first_kind == CAPITAL),
            has_non_space & (last_kind == FULL_STOP),
        ]
    )
    return (
        LineFeatures(
            features.astype(np.float32),
            lengths,
            lengths_to_offsets(segment_sums(has_word, all_offsets)),
        ),
        has_word,
        all_offsets,
    )


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(segment_ids(offsets).view(np.uint64) << 32 | hashes >> 32)
    return segment_sums(run_start_mask(sorted_keys, offsets), offsets)


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, first-line and last-line flags, and a bias term."""
    text_ids = segment_ids(offsets)
    is_first = np.diff(text_ids, prepend=-1) != 0
    is_last = np.diff(text_ids, append=-1) != 0
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[is_first], next_features[is_last] = 0, 0
    return np.column_stack(
        [
            features,
            prev_features,
            next_features,
            is_first,
            is_last,
            np.ones(len(features)),
        ]
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[LineFeatures, np.ndarray]:
    kind_lookup = character_kinds()
    n_features = extract_line_features(TextBlock.of(pa.array([""])), kind_lookup)[
        0
    ].features.shape[1]

    def compute_line_features(block: TextBlock) -> pa.Array:
        (features, lengths, offsets), _, _ = extract_line_features(block, kind_lookup)
        flat_features = list_array(features.ravel(), offsets * n_features)
        return struct_array(
            features=flat_features, lengths=list_array(lengths, offsets)
        )

    valid_labels = labels.filter("int(label) IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(expr("min(int(label)) AS label"))
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("draw", "label").agg(F.max("text").alias("text"))
    featurized = texts.select(
        "draw",
        "label",
        map_text_blocks(
            compute_line_features, "features array<float>, lengths array<long>", "text"
        ).alias("lines"),
    )
    with Workspace(docs.sparkSession, "training-lines") as workspace:
        # Select the sample using only line counts, so features of excluded documents are never collected.
        with_line_counts = workspace.materialize(featurized).withColumn(
            "n_lines", size("lines.lengths")
        )
        eligible_docs = with_line_counts.filter(col("n_lines").between(1, max_lines))
        running_totals = eligible_docs.select(
            "draw", F.sum("n_lines").over(Window.orderBy("draw")).alias("so_far")
        )
        sample = with_line_counts.join(
            broadcast(running_totals.filter(col("so_far") <= max_lines)),
            "draw",
            "left_semi",
        )
        sample_table = (
            sample.select("draw", "label", "lines.*").toArrow().sort_by("draw")
        )
    features = sample_table["features"].combine_chunks()
    lengths = sample_table["lengths"].combine_chunks()
    offsets = lengths_to_offsets(lengths.value_lengths().to_numpy())
    lines = LineFeatures(
        features.flatten().to_numpy().reshape(-1, n_features),
        lengths.flatten().to_numpy(),
        offsets,
    )
    return lines, sample_table["label"].to_numpy().astype(np.int64)
