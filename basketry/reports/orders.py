"""Order reports over time: delivery distance, fees and recorded revenue.

Each report can be filtered to order dates in [`start`, `end`) and is sorted chronologically.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from basketry.functions.exact import exact_divide, cast_decimals_to_double
from basketry.functions.times import format_year_month, in_date_range
from basketry.plans.warehouse import open_shop


def delivery_reach_daily(
    spark: SparkSession, source: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the order count and the average and maximum delivery distance per day."""
    return _aggregate_by_day(
        _orders(spark, source, start, end),
        count("*").alias("orders"),
        avg("delivery_distance_meters").alias("avg_delivery_distance_m"),
        F.max("delivery_distance_meters").alias("max_delivery_distance_m"),
    )


def fee_ratio_daily(
    spark: SparkSession, source: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily average fees and basket value, and the ratio of average combined fees to average basket value."""
    combined_fees = col("service_fee") + col("courier_base_fee")
    daily_df = _aggregate_by_day(
        _orders(spark, source, start, end),
        _mean("service_fee").alias("avg_service_fee"),
        _mean("courier_base_fee").alias("avg_courier_fee"),
        _mean("total_basket_value").alias("avg_basket_value"),
        (F.sum(combined_fees) * count("total_basket_value")).alias("scaled_fees"),
        (F.sum("total_basket_value") * count(combined_fees)).alias("scaled_value"),
    )
    ratio_expr = exact_divide("scaled_fees", "scaled_value", 2)
    return cast_decimals_to_double(
        daily_df.selectExpr(
            "* EXCEPT (scaled_fees, scaled_value)",
            f"{ratio_expr} AS fee_to_basket_ratio",
        )
    )


def courier_cost_daily(
    spark: SparkSession, source: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """What couriers were paid each day."""
    total_cost = F.sum("courier_base_fee").alias("total_courier_costs")
    return cast_decimals_to_double(
        _aggregate_by_day(_orders(spark, source, start, end), total_cost)
    )


def revenue_monthly(
    spark: SparkSession, source: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return monthly revenue from recorded basket values, which are net of discounts and exclude fees."""
    orders_by_month = _orders(spark, source, start, end).groupBy(
        expr(f"{format_year_month('order_date')} AS order_month")
    )
    return cast_decimals_to_double(
        orders_by_month.agg(F.sum("total_basket_value").alias("total_revenue"))
    ).orderBy("order_month")


def _orders(
    spark: SparkSession, source: str, start: date | None, end: date | None
) -> DataFrame:
    orders_df = open_shop(spark, source, start).order_headers.withColumnRenamed(
        "time_order_received_date", "order_date"
    )
    return orders_df.filter(in_date_range("order_date", start, end))


def _aggregate_by_day(orders_df: DataFrame, *aggregates: Column) -> DataFrame:
    return orders_df.groupBy("order_date").agg(*aggregates).orderBy("order_date")


def _mean(column: str) -> Column:
    """Average a decimal column as a double, because `avg` would limit the result to six decimal places."""
    return expr(f"try_divide(CAST(sum({column}) AS DOUBLE), count({column}))")
