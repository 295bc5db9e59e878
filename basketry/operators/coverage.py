"""Sweep-line operators over half-open date intervals, such as promotions.

Intervals are aggregated to one net count change per key and day before sorting. Each key therefore
has at most one row per calendar day, regardless of the number or length of its intervals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketry.functions.times import cast_to_date
from basketry.operators.joins import sparse_lookup_join

_WEEKS = 52


def find_covered_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str, at_least: int = 1
) -> DataFrame:
    """Return the maximal periods covered by `at_least` or more intervals, as (key, run_start, run_end, max_depth)."""
    key_window = f"OVER (PARTITION BY {key} ORDER BY edge)"
    return (
        _edges(intervals, [key], start_col, end_col)
        .selectExpr(
            "*",
            f"sum(step) {key_window} AS depth",
            f"lead(edge) {key_window} AS next_edge",
        )
        .filter(f"depth >= {at_least}")
        .selectExpr(
            "*",
            f"max(IF(depth - step < {at_least}, edge, NULL)) {key_window} AS run_start",
        )
        .groupBy(key, "run_start")
        .agg(F.max("next_edge").alias("run_end"), F.max("depth").alias("max_depth"))
    )


def join_covering_interval(
    df: DataFrame, intervals: DataFrame, key: str, time_col: str, how: str = "left"
) -> DataFrame:
    """Range join each row to its key's interval from `find_covered_intervals` that contains `time_col`.

    The join key is salted by week, which distributes a hot key's rows and replicates an interval only
    for the weeks it spans. Spark's size estimate ignores this replication, so the size is measured.
    """
    start_week = _week_number("run_start")
    end_week = _week_number("run_end")
    weeks_expr = f"transform(sequence({start_week}, least({end_week}, {start_week} + {_WEEKS - 1})), week -> pmod(week, {_WEEKS}))"
    return sparse_lookup_join(
        df.selectExpr("*", f"pmod({_week_number(time_col)}, {_WEEKS}) AS week"),
        intervals.selectExpr("*", f"explode({weeks_expr}) AS week"),
        [key, "week"],
        how,
        where=f"run_start <= {time_col} AND {time_col} < run_end",
    ).drop("week")


def compute_active_labels(
    intervals: DataFrame, key: str, start_col: str, end_col: str, label_col: str
) -> DataFrame:
    """Return each key's active labels from each interval boundary onwards, as (key, edge, in_force).

    `in_force` has one (label, windows) element per distinct label, including null, where `windows`
    counts the active intervals with that label. The array is empty when no interval is active.
    """
    label_window = f"OVER (PARTITION BY {key}, {label_col} ORDER BY edge)"
    return (
        _edges(intervals, [key, label_col], start_col, end_col)
        .selectExpr(
            "*", f"dense_rank() OVER (PARTITION BY {key} ORDER BY edge) AS own_place"
        )
        .selectExpr(
            "*",
            f"sum(step) {label_window} AS windows",
            f"lead(own_place) {label_window} AS next_place",
        )
        .selectExpr(
            "*",
            "explode(sequence(own_place, IF(windows > 0, next_place - 1, own_place))) AS place",
        )
        .groupBy(key, "place")
        .agg(
            F.max("edge").alias("edge"),
            expr(
                f"sort_array(collect_list(IF(windows > 0, struct({label_col}, windows), NULL))) AS in_force"
            ),
        )
        .drop("place")
    )


def _edges(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    boundaries_expr = f"inline(array(struct({start_col} AS edge, 1 AS step), struct({end_col} AS edge, -1 AS step)))"
    return (
        intervals.filter(f"{start_col} < {end_col}")
        .selectExpr(*keys, boundaries_expr)
        .groupBy(*keys, "edge")
        .agg(F.sum("step").alias("step"))
    )


def _week_number(time_col: str) -> str:
    return f"floor(unix_date({cast_to_date(time_col)}) / 7)"
