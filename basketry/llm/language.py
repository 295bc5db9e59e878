"""Language identification with one character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy, in bits per character. There is
always a closest language, so a text is rejected if even its best score is unusually high. The rejection
threshold is calibrated on held-out labelled documents.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from basketry.llm.blocks import iter_text_blocks, whole_text
from basketry.llm.cross_entropy import (
    GRAM_BLOCK_BYTES,
    CharacterModels,
    build_models,
    with_surprisal,
)
from basketry.llm.kneser_ney import iter_ngrams, symbol_table
from basketry.sources.scratch import Workspace, materialize, scratch_scope

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_CALIBRATION_MODULUS = 10

# Sampling noise in bits per character scales with sqrt(1 / length). Topic variation roughly equals it at this length.
_TOPIC_LENGTH = 1000
_EXCESS_BITS_EXPR = (
    f"(bits_per_char - usual) / sqrt(try_divide(1, characters) + 1 / {_TOPIC_LENGTH})"
)


class LanguageModel(NamedTuple):
    """Per-language models and baseline bits per character, with the maximum accepted excess over the baseline."""

    models: CharacterModels
    usual_bits: dict[str, float]
    max_excess: float


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row by its text alone, returning doc_id, closest, probability, bits_per_char and language.

    `language` is the `closest` language, or `und` if the text is rejected. Both are `und`, with probability 0,
    if the text has no letters or the model has no languages. Ties go to the first language in code point order.
    """
    baselines = lit(
        [model.usual_bits.get(lang, math.inf) for lang in model.models.languages]
        + [math.inf]
    )
    scored = _with_closest_language(docs, "doc_id", model.models).withColumn(
        "usual", element_at(baselines, col("place"))
    )
    language = when(expr(_EXCESS_BITS_EXPR) > model.max_excess, UNDETERMINED).otherwise(
        col("closest")
    )
    return scored.select(
        "doc_id", "closest", "probability", "bits_per_char", language.alias("language")
    )


def fit_language_model(
    docs: DataFrame,
    max_broadcast_grams: int = 2_000_000,
    false_rejection_rate: float = 0.005,
) -> LanguageModel:
    """Train on all n-grams in the full `text` of every row with a non-null `lang`, including duplicate rows.

    Models larger than `max_broadcast_grams` stay in tables, which changes how texts are scored but not their scores.
    Before the final fit, 10% of the texts are held out to calibrate a threshold that rejects about
    `false_rejection_rate` of the texts in known languages. A language with no held-out texts is never rejected.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), whole_text("text").alias("text")
    )
    # Split by text hash so duplicates cannot leak between the training and holdout sets.
    labelled = labelled.withColumn(
        "held_back", pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0
    )
    with Workspace(docs.sparkSession, "languages") as workspace:
        counts = workspace.materialize(_count_grams(labelled))
        with scratch_scope(docs.sparkSession, "calibration"):
            training = counts.filter("training > 0").selectExpr(
                "lang", "gram", "training AS count"
            )
            scored = _with_closest_language(
                labelled.filter("held_back"),
                "lang",
                build_models(training, max_broadcast_grams),
            )
            correct_predictions = materialize(scored, "trials").filter(
                "lang = closest AND characters > 0"
            )
            baseline_bits, max_excess = _calibrate(
                correct_predictions, false_rejection_rate
            )
        log.info("Usual bits per character: %s", baseline_bits)
        return LanguageModel(
            build_models(counts.drop("training"), max_broadcast_grams),
            baseline_bits,
            max_excess,
        )


def _count_grams(labelled: DataFrame) -> DataFrame:
    """Count n-grams per language, both overall (`count`) and excluding held-out texts (`training`)."""
    symbol_map = symbol_table()

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, is_holdout in set(
                zip(batch["lang"].to_pylist(), batch["held_back"].to_pylist())
            ):
                mask = pc.and_(
                    pc.equal(batch["lang"], lang),
                    pc.equal(batch["held_back"], is_holdout),
                )
                for (block,) in iter_text_blocks(
                    batch["text"].filter(mask), block_bytes=GRAM_BLOCK_BYTES
                ):
                    for grams, _ in iter_ngrams(block, symbol_map):
                        grams, counts = np.unique(
                            grams.view(np.int64), return_counts=True
                        )
                        key_cols = {"lang": pa.repeat(lang, len(grams)), "gram": grams}
                        yield pa.record_batch(
                            {
                                **key_cols,
                                "count": counts,
                                "training": counts * (not is_holdout),
                            }
                        )

    partial_counts = labelled.mapInArrow(
        count_grams, "lang string, gram long, count long, training long"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), F.sum("training").alias("training")
    )


def _calibrate(
    predictions: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's baseline bits per character and the rejection threshold.

    The threshold is an order statistic of the held-out texts' excess, read from a histogram with bin width 0.1.
    """
    baselines = predictions.groupBy("lang").agg(
        expr("round(avg(bits_per_char), 4) AS usual")
    )
    binned = predictions.join(broadcast(baselines), "lang").selectExpr(
        f"ceil(10 * {_EXCESS_BITS_EXPR}) / 10 AS excess"
    )
    histogram = sorted(binned.groupBy("excess").count().collect())
    if not histogram:
        return {}, math.inf
    cum_counts = np.cumsum([count for _, count in histogram])
    bin_idx = np.searchsorted(
        cum_counts,
        min((cum_counts[-1] + 1) * (1 - false_rejection_rate), cum_counts[-1]),
    )
    return dict(baselines.collect()), histogram[bin_idx].excess


def _with_closest_language(
    df: DataFrame, passthrough_col: str, models: CharacterModels
) -> DataFrame:
    """Find each row's closest language. `place` is its 1-based index in `models.languages`, or -1 if there is none."""
    scored = with_surprisal(df, passthrough_col, models).selectExpr(
        "*", "IF(characters > 0, array_min(bits), NULL) AS lowest"
    )
    predictions = scored.selectExpr(
        passthrough_col,
        "characters",
        "coalesce(int(array_position(bits, lowest)), -1) AS place",
        "coalesce(try_divide(1, aggregate(bits, 0D, (total, n) -> total + pow(2, lowest - n))), 0) AS probability",
        "try_divide(lowest, characters) AS bits_per_char",
    )
    return predictions.withColumn(
        "closest", element_at(lit([*models.languages, UNDETERMINED]), col("place"))
    )
