"""DataFrame implementation of `kneser_ney`, for models that are too large to broadcast.

The formulas and results are the same. Every join key is an n-gram, or an n-gram with one symbol removed,
so the number of rows per key and language is bounded by the alphabet size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)

from basketry.llm.kneser_ney import ORDER, SYMBOL_BITS, estimate_discount
from basketry.sources.scratch import materialize


class LevelTables(NamedTuple):
    """Model tables for one n-gram order, across all languages.

    Holds discounted probabilities as (lang, gram, direct) and backoff weights as (lang, context, leftover).
    """

    direct: DataFrame
    leftover: DataFrame


def write_level_tables(counts: DataFrame) -> list[LevelTables]:
    """Materialize the model tables from (lang, gram, count) and return them lowest order first."""
    discount = estimate_discount(
        count_if(col("count") == 1), count_if(col("count") == 2)
    )
    levels = []
    for order in range(ORDER, 0, -1):
        counts = counts.withColumn("context", _context(order))
        contexts = counts.groupBy("lang", "context").agg(
            expr("sum(count) AS total"), expr("count(*) AS followers")
        )
        discounts = counts.groupBy("lang").agg(discount.alias("discount"))
        contexts = materialize(contexts.join(broadcast(discounts), "lang"), "contexts")
        joined = counts.join(contexts, ["lang", "context"])
        probs = materialize(
            joined.selectExpr(
                "lang", "gram", "float((count - discount) / total) AS direct"
            ),
            "grams",
        )
        backoff_weights = contexts.selectExpr(
            "lang", "context", "float(discount * followers / total) AS leftover"
        )
        levels.append(LevelTables(probs, backoff_weights))
        counts = probs.groupBy("lang", _drop_oldest_symbols(1).alias("gram")).count()
    return levels[::-1]


def build_surprisal_table(
    levels: Sequence[LevelTables], languages: list[str], grams: DataFrame
) -> DataFrame:
    """Return the last symbol's per-language surprisal (`bits`) for each distinct `gram` in a materialized table."""
    probs = grams.sparkSession.range(1).select(
        col("id").alias("gram"),
        explode(lit(languages)).alias("lang"),
        lit(2.0**-SYMBOL_BITS).alias("chance"),
    )
    for order, level in enumerate(levels, 1):
        probs = (
            grams.select(_drop_oldest_symbols(ORDER - order).alias("gram"))
            .distinct()
            .withColumns(
                {"shorter": _drop_oldest_symbols(1), "context": _context(order)}
            )
            .join(probs.withColumnRenamed("gram", "shorter"), "shorter")
            .join(level.leftover, ["lang", "context"], "left")
            .join(level.direct, ["lang", "gram"], "left")
            .selectExpr(
                "gram",
                "lang",
                "chance * coalesce(leftover, 1) + coalesce(direct, 0) AS chance",
            )
        )
    return probs.groupBy("gram").agg(
        expr("sort_array(collect_list(struct(lang, -log2(chance) AS n))).n AS bits")
    )


def _drop_oldest_symbols(num_symbols: int) -> Column:
    return shiftrightunsigned("gram", SYMBOL_BITS * num_symbols)


def _context(order: int) -> Column:
    return col("gram").bitwiseAND((1 << SYMBOL_BITS * (order - 1)) - 1)
