"""Measure drift between incremental loads and a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, trunc

from basketry import defaults
from basketry.functions.exact import cast_decimals_to_double
from basketry.plans.incremental import load_table, replayed_loads
from basketry.plans.warehouse import Warehouse


def mart_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare a mart's stored and rebuilt revenue by month, and count the days on which any value differs."""
    combined = stored.selectExpr("*", "true AS is_stored").unionByName(
        rebuilt.selectExpr("*", "false AS is_stored")
    )
    return (
        combined.groupBy(*stored.columns)
        .agg(
            count_if("is_stored").alias("stored"),
            expr("count_if(NOT is_stored) AS rebuilt"),
        )
        .groupBy(trunc("order_date", "MONTH").alias("order_month"))
        .agg(
            expr("sum(revenue * stored) AS stored_revenue"),
            expr("sum(revenue * rebuilt) AS rebuilt_revenue"),
            expr("sum(revenue * (rebuilt - stored)) AS missing_revenue"),
            expr(
                "count(DISTINCT IF(stored != rebuilt, order_date, NULL)) AS stale_days"
            ),
        )
    )


def category_mart_drift(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Report the category mart's drift after two watermark loads, which shows the lookback a repair needs."""
    warehouse = Warehouse(spark, target)
    table_name = "rep_category_performance"
    initial_shop, current_shop = replayed_loads(spark, source, first_load)
    current_shop = current_shop.computed_once(table_name)
    for shop in (initial_shop, current_shop):
        load_table(shop, warehouse, table_name)
    return cast_decimals_to_double(
        mart_drift(warehouse.table(table_name).read(), current_shop.dataset(table_name))
    )
