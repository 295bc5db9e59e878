"""Exact quantile scores without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from basketry.operators.sequences import with_preceding_sum

# Logarithmic buckets: a few thousand span any range of values, and each is under 2% wide.
_BUCKET = "CAST(sign(value) * log1p(abs(value)) * 64 AS INT)"


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a score column per measure: 1 + floor(levels * rows with a lower value / total rows).

    `measures` maps each score's column name to a non-null integer or decimal expression. Only the
    thresholds at which a score increases are collected, fewer than `levels` per measure, which
    avoids a join back to the input.
    """
    structs = ", ".join(
        f"struct('{name}' AS measure, {expr} AS value)"
        for name, expr in measures.items()
    )
    histogram = (
        df.selectExpr(f"inline(array({structs}))")
        .groupBy("measure", "value")
        .agg(count("*").alias("n"))
    )
    thresholds = (
        with_preceding_sum(
            histogram, "measure", _BUCKET, ["value"], amount="n", name="lower_rows"
        )
        .groupBy(
            "measure",
            F.expr(f"1 + lower_rows * {levels} DIV {max(df.count(), 1)} AS score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def build_score_sql(name: str) -> str:
        cases = (
            f"IF({measures[name]} >= {t.lowest}, {t.score}L, 1L)"
            for t in thresholds
            if t.measure == name
        )
        return f"array_max(array({', '.join(['1L', *cases])})) AS {name}"

    return df.selectExpr("*", *map(build_score_sql, measures))
