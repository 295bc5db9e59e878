"""Approximate audience sizes and delivery distance percentiles, computed from small, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
)

from basketry.functions.times import cast_to_date, format_year_month
from basketry.models.facts import ORDER_TIME
from basketry.operators.sequences import with_global_row_number
from basketry.plans.warehouse import Warehouse, open_shop

# 2^14 registers or entries give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def approx_customer_reach(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers per category, by month and for all time.

    One HyperLogLog sketch per category and month is stored in the warehouse at `target`. Longer
    periods are computed by merging these sketches, without rescanning the orders.
    """
    sketch_table = Warehouse(spark, target).table_in(
        "reporting", "customer_reach_sketches"
    )
    sketch_table.overwrite(
        _buyers(spark, source)
        .groupBy(
            "category", expr(f"{format_year_month(cast_to_date(ORDER_TIME))} AS month")
        )
        .agg(hll_sketch_agg("customer", SKETCH_BITS).alias("sketch"))
    )
    return (
        sketch_table.read()
        .selectExpr("category", "explode(array(month, 'all')) AS period", "sketch")
        .groupBy("category", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"))
    )


def approx_category_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the customers shared by each pair of categories by intersecting their theta sketches."""
    sketches = (
        _buyers(spark, source)
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(theta_sketch_agg("customer", SKETCH_BITS).alias("sketch"))
    )
    numbered_sketches = with_global_row_number(sketches, ["category"], "place")
    left_df = numbered_sketches.selectExpr(
        "place", "category AS category_a", "sketch AS sketch_a"
    )
    right_df = numbered_sketches.filter("place > 1").selectExpr(
        "explode(sequence(1, place - 1)) AS place",
        "category AS category_b",
        "sketch AS sketch_b",
    )
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return left_df.join(right_df, "place").select(
        "category_a", "category_b", overlap.alias("approx_shared_customers")
    )


def approx_delivery_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of delivery distance for each month."""
    return (
        open_shop(spark, source)
        .order_headers.filter("delivery_distance_meters IS NOT NULL")
        .groupBy(trunc("time_order_received_date", "MONTH").alias("order_month"))
        .agg(
            count("*").alias("orders"),
            percentile_approx(
                "delivery_distance_meters", [0.5, 0.9, 0.99], RANK_ACCURACY
            ).alias("radii"),
        )
        .selectExpr(
            "order_month",
            "orders",
            "radii[0] AS p50_m",
            "radii[1] AS p90_m",
            "radii[2] AS p99_m",
        )
    )


def _buyers(spark: SparkSession, source: str) -> DataFrame:
    """Return the category, order time and hashed customer key of each priced line with a known customer.

    Keys are hashed because both HyperLogLog and theta sketches ignore empty strings.
    """
    return (
        open_shop(spark, source)
        .priced_lines.filter("customer_key IS NOT NULL")
        .selectExpr("category", ORDER_TIME, "xxhash64(customer_key) AS customer")
    )
