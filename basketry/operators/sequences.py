"""Skew-resistant window operations that never send all of a key's rows to a single task.

Each runs within buckets first, then across one summary row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from basketry.functions.times import hour_of
from basketry.sources.scratch import materialize


def with_next_time(
    df: DataFrame, key: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add the next row's timestamp per key as `name`. The first column of `order_by` must be that timestamp.

    Crossing hour boundaries needs only keys and timestamps, so wide rows are shuffled only once.
    """
    time_col = order_by[0]
    hourly = df.selectExpr("*", f"{hour_of(time_col)} AS hour")
    next_bucket_starts = (
        hourly.groupBy(key, "hour")
        .agg(expr(f"min({time_col}) AS opening"))
        .selectExpr(
            key,
            "hour",
            f"lead(opening) OVER (PARTITION BY {key} ORDER BY hour) AS next_opening",
        )
    )
    next_in_hour = f"lead({time_col}) OVER (PARTITION BY {key}, hour ORDER BY {', '.join(order_by)})"
    joined = hourly.join(next_bucket_starts.hint("merge"), [key, "hour"], "left")
    return joined.selectExpr(
        *df.columns, f"coalesce({next_in_hour}, next_opening) AS {name}"
    )


def with_previous(
    df: DataFrame, key: str, time_col: str, value_col: str, name: str
) -> DataFrame:
    """Add the previous row's `value_col` per key as `name`. Timestamps must be unique within a key."""
    hour_window = (
        f"OVER (PARTITION BY {key}, {hour_of(time_col)} ORDER BY {time_col} DESC)"
    )
    hourly = df.selectExpr(
        "*",
        f"lead({value_col}) {hour_window} AS {name}",
        f"lead({time_col}) {hour_window} IS NULL AS opens_hour",
        f"first({value_col}) {hour_window} AS closing_value",
    )
    previous_bucket_value = expr(
        f"lag(closing_value) OVER (PARTITION BY {key} ORDER BY {time_col})"
    )
    first_rows = hourly.filter("opens_hour").withColumn(name, previous_bucket_value)
    return (
        hourly.filter("NOT opens_hour")
        .unionByName(first_rows)
        .drop("opens_hour", "closing_value")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number by ascending `order_by`, using a range-partitioned sort."""
    position_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS serial",
    )
    sorted_df = materialize(
        df.orderBy(*map(expr, order_by)).selectExpr("*", *position_exprs), name
    )
    # One row per partition, which bounds both the unpartitioned window and the broadcast.
    offsets = (
        sorted_df.groupBy("part")
        .agg(count("*").alias("n"), F.max("serial").alias("last_serial"))
        .selectExpr("part", "sum(n) OVER (ORDER BY part) - last_serial AS shift")
    )
    return sorted_df.join(broadcast(offsets), "part").selectExpr(
        *df.columns, f"serial + shift AS {name}"
    )


def with_preceding_sum(
    df: DataFrame,
    key: str,
    bucket_expr: str,
    order_by: Sequence[str],
    amount: str,
    name: str,
) -> DataFrame:
    """Add the sum of `amount` over preceding rows per key. `bucket_expr` must be non-decreasing in `order_by`."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucketed = df.selectExpr("*", f"{bucket_expr} AS bucket")
    offsets = (
        bucketed.groupBy(key, "bucket")
        .agg(expr(f"sum({amount}) AS total"))
        .selectExpr(
            key,
            "bucket",
            f"sum(total) OVER (PARTITION BY {key} ORDER BY bucket {frame}) AS carried",
        )
    )
    sum_in_bucket = f"sum({amount}) OVER (PARTITION BY {key}, bucket ORDER BY {', '.join(order_by)} {frame})"
    return bucketed.join(offsets, [key, "bucket"], "left").selectExpr(
        *df.columns, f"coalesce(carried, 0) + coalesce({sum_in_bucket}, 0) AS {name}"
    )
