"""Score whole texts by their total surprisal, in bits, under per-language character models of any size.

Small models are broadcast in full. For larger models, only the surprisals of the most frequent n-grams are
broadcast, and the rest are joined against the model tables. Neither path drops n-grams, so the scores are the same.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, monotonically_increasing_id

from basketry.llm.arrays import (
    list_array,
    splitmix64,
    segment_ids,
    struct_array,
    segment_sums,
)
from basketry.llm.blocks import TextBlock, map_text_blocks
from basketry.llm.characters import CAPITAL, SMALL_LETTER, character_kinds
from basketry.llm.gram_tables import (
    LevelTables,
    build_surprisal_table,
    write_level_tables,
)
from basketry.llm.kneser_ney import (
    HashArray,
    build_levels,
    iter_ngrams,
    surprisal,
    symbol_table,
)
from basketry.operators.joins import salted_lookup_join
from basketry.sources.scratch import Workspace, materialize

# Each distinct n-gram is looked up once per block, so larger blocks than usual save lookups.
GRAM_BLOCK_BYTES = 2 * 1024**2

# An n-gram's surprisals for this many languages fit within the memory budget of one n-gram in a full model.
_COSTS_PER_GRAM = 16


class CharacterModels(NamedTuple):
    """One character model per language, with `languages` sorted in code point order.

    `costs` runs on executors and yields each language's surprisals for the given n-grams, or NaN for n-grams
    that must be looked up in `tables`.
    """

    languages: list[str]
    costs: Callable[[np.ndarray], Iterator[np.ndarray]]
    tables: Sequence[LevelTables] = ()


def build_models(counts: DataFrame, max_broadcast_grams: int) -> CharacterModels:
    """Build character models from a materialized (lang, gram, count) table.

    At most 96 * `max_broadcast_grams` bytes are sent to each task.
    """
    model_sizes = dict(counts.groupBy("lang").count().collect())
    languages = sorted(model_sizes)
    if sum(model_sizes.values()) <= max_broadcast_grams:
        all_counts = counts.toArrow().sort_by("gram")
        by_lang = (
            all_counts.filter(pc.equal(all_counts["lang"], lang)) for lang in languages
        )
        levels = [
            build_levels(
                table["gram"].to_numpy().view(np.uint64), table["count"].to_numpy()
            )
            for table in by_lang
        ]
        return CharacterModels(languages, partial(surprisal, levels))

    tables = write_level_tables(counts)
    limit = (
        max_broadcast_grams * _COSTS_PER_GRAM // max(len(languages), _COSTS_PER_GRAM)
    )
    with Workspace(counts.sparkSession, "frequent-grams") as workspace:
        top_grams = build_surprisal_table(
            tables, languages, _select_top_grams(counts, limit, workspace)
        ).toArrow()
    hashes = splitmix64(top_grams["gram"].to_numpy().view(np.uint64))
    hashes, sort_idx = np.unique(hashes, return_index=True)
    bits = pc.list_flatten(top_grams["bits"]).to_numpy().reshape(-1, len(languages))
    arrays = [HashArray(hashes, costs[sort_idx].astype(np.float32)) for costs in bits.T]
    return CharacterModels(languages, partial(_look_up_costs, arrays), tables)


def with_surprisal(
    df: DataFrame, passthrough_col: str, models: CharacterModels
) -> DataFrame:
    """Return `passthrough_col`, per-language `bits` and `characters` (0 if the text has no letters) for each row."""
    scored = df.select(
        passthrough_col, _partial_surprisal(models).alias("measured")
    ).select(passthrough_col, "measured.*")
    if not models.tables:
        return scored.drop("rare")
    with Workspace(df.sparkSession, "rare-grams") as workspace:
        # Materializing makes the generated ids a stable key, even for duplicate rows and rows without an id.
        scored = workspace.materialize(
            scored.withColumn("row", monotonically_increasing_id())
        )
        occurrences = scored.selectExpr("row", "inline(rare)")
        gram_counts = workspace.materialize(occurrences.groupBy("gram").count())
        costs = workspace.materialize(
            build_surprisal_table(models.tables, models.languages, gram_counts)
        )
        totals = array(
            *(
                F.sum(col("times") * col("bits")[i])
                for i in range(len(models.languages))
            )
        )
        rare_costs = salted_lookup_join(
            occurrences, costs, "gram", spread_by="row", how="inner", counts=gram_counts
        )
        joined = scored.join(
            rare_costs.groupBy("row").agg(totals.alias("further")), "row", "left"
        )
        bits_expr = "coalesce(zip_with(bits, further, (some, more) -> some + more), bits) AS bits"
        return materialize(
            joined.selectExpr(passthrough_col, bits_expr, "characters"), "bits"
        )


def _select_top_grams(counts: DataFrame, limit: int, workspace: Workspace) -> DataFrame:
    """Select up to `limit` of the most frequent n-grams, using a histogram of at most 1,024 bins to avoid a sort."""
    binned = workspace.materialize(
        counts.groupBy("gram").agg(expr("int(16 * log2(sum(count))) AS class"))
    )
    for frequency_bin, num_grams in sorted(
        binned.groupBy("class").count().collect(), reverse=True
    ):
        if (limit := limit - num_grams) < 0:
            return binned.filter(col("class") > frequency_bin)
    return binned


def _look_up_costs(
    arrays: Sequence[HashArray], grams: np.ndarray
) -> Iterator[np.ndarray]:
    hashes = splitmix64(grams)
    return (costs.get(hashes, np.nan) for costs in arrays)


def _partial_surprisal(models: CharacterModels) -> Column:
    """Score each text using broadcast data only. Unscored n-grams are listed in `rare` with their counts (`times`)."""
    symbol_map = symbol_table()
    is_letter = np.isin(character_kinds(), (SMALL_LETTER, CAPITAL))
    get_costs = models.costs
    num_languages = len(models.languages)

    def score_block(block: TextBlock) -> pa.Array:
        bits = np.zeros((num_languages, len(block)))
        char_counts = np.zeros(len(block), np.int64)
        rare_chunks = [np.zeros((3, 0), np.int64)]
        text_bounds = np.arange(len(block) + 1)
        for grams, offsets in iter_ngrams(block, symbol_map):
            encoded = pa.array(grams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            gram_idx = encoded.indices.to_numpy().astype(np.intp)
            char_counts += np.diff(offsets)
            is_rare = np.zeros(len(distinct), bool)
            for total, costs in zip(bits, get_costs(distinct)):
                is_rare |= np.isnan(costs)
                total += segment_sums(
                    np.where(is_rare, 0, costs)[gram_idx], offsets, float
                )
            if is_rare.any():
                keys, counts = np.unique(
                    (segment_ids(offsets) << 32 | gram_idx)[is_rare[gram_idx]],
                    return_counts=True,
                )
                rare_chunks.append(
                    [keys >> 32, distinct.view(np.int64)[keys & 0xFFFFFFFF], counts]
                )
        text_idx, rare_grams, counts = np.concatenate(rare_chunks, axis=1)
        code_points, offsets = block.code_points()
        return struct_array(
            bits=list_array(bits.T.ravel(), text_bounds * num_languages),
            characters=char_counts
            * (segment_sums(is_letter[code_points], offsets, np.int32) > 0),
            rare=list_array(
                struct_array(gram=rare_grams, times=counts),
                np.searchsorted(text_idx, text_bounds),
            ),
        )

    schema = "bits array<double>, characters long, rare array<struct<gram: long, times: long>>"
    return map_text_blocks(score_block, schema, "text", block_bytes=GRAM_BLOCK_BYTES)
