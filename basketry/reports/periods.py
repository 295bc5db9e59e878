"""Core business metrics for arbitrary periods: delivery distance, items sold, revenue and costs."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr

from basketry import defaults
from basketry.functions.exact import cast_decimals_to_double
from basketry.functions.text import to_sql_literals
from basketry.functions.times import cast_to_date, in_date_range
from basketry.models.facts import ORDER_TIME
from basketry.models.shop import Shop
from basketry.operators.joins import lookup_join
from basketry.plans.warehouse import Warehouse, open_shop
from basketry.session import run_concurrently
from basketry.sources.table import Table

log = logging.getLogger(__name__)

_REQUIRED_TABLES = ("fct_purchases", "fct_purchases_items", "dim_item")


class Period(NamedTuple):
    """A named range of order dates from `start` (inclusive) to `end` (exclusive). Both bounds are optional."""

    name: str
    start: date | None = None
    end: date | None = None


PERIODS = (
    Period("all"),
    Period("first_half", defaults.YEAR_START, defaults.MID_YEAR),
    Period("second_half", defaults.MID_YEAR, defaults.YEAR_END),
    Period("midsummer", date(2023, 6, 19), date(2023, 7, 10)),
    Period("next_year", defaults.YEAR_END, date(2025, 1, 1)),
)


def period_items(warehouse: Warehouse) -> Table:
    """Return the output table of item names, average prices and units per period, sorted by units descending."""
    return warehouse.table_in("reporting", "period_items")


def period_business_report(
    spark: SparkSession,
    source: str,
    periods: Sequence[Period] = PERIODS,
    target: str | None = None,
) -> DataFrame:
    """Return one row per period, in input order, with orders, delivery distance, revenue, courier cost and item sales.

    Periods may overlap or be empty. Metrics come from the stored fact tables; if `source` is a landing folder,
    those are first written to the `target` warehouse. Per-period item sales are also written there.
    Each fact table is scanned once, regardless of the number of periods.
    """
    if not periods:
        raise ValueError("Give at least one period")
    warehouse = Warehouse(spark, target)
    shop = _with_stored_facts(open_shop(spark, source), warehouse)
    period_name_expr = f"array({to_sql_literals(period.name for period in periods)})[int(period_no) - 1] AS period"

    def explode_by_period(df: DataFrame) -> DataFrame:
        period_no_exprs = (
            f"IF({in_date_range(cast_to_date(ORDER_TIME), p.start, p.end)}, {n}L, NULL)"
            for n, p in enumerate(periods, 1)
        )
        return df.selectExpr(
            "*", f"explode(array({', '.join(period_no_exprs)})) AS period_no"
        ).filter("period_no IS NOT NULL")

    item_sales = explode_by_period(shop.fct_purchases_items).groupBy(
        "period_no", "item_key"
    )
    item_sales = item_sales.agg(
        F.sum("quantity").alias("units_sold"),
        expr("sum(IF(was_on_promo, quantity, 0)) AS promo_items_sold"),
        count("*").alias("lines"),
        F.sum("item_price_at_purchase").alias("price_total"),
    )
    items_df = lookup_join(
        item_sales, shop.dim_item.select("item_key", "item_name_en"), ["item_key"]
    )
    items_df = items_df.selectExpr(
        period_name_expr, "*", "double(price_total) / lines AS avg_price"
    )
    items_table = period_items(warehouse)
    items_table.overwrite(items_df.orderBy("period_no", desc("units_sold"), "item_key"))
    log.info("Each period's items are in %s", items_table.folder)

    order_metrics = explode_by_period(shop.fct_purchases).groupBy("period_no")
    order_metrics = order_metrics.agg(
        count("*").alias("orders"),
        avg("delivery_distance_meters").alias("avg_delivery_distance_m"),
        F.max("delivery_distance_meters").alias("max_delivery_distance_m"),
        F.sum("total_basket_value").alias("total_revenue"),
        F.sum("courier_base_fee").alias("total_courier_costs"),
    )
    sales_metrics = items_table.read().groupBy("period_no")
    sales_metrics = sales_metrics.agg(
        count("*").alias("distinct_items_sold"),
        F.sum("units_sold").alias("units_sold"),
        expr("double(sum(price_total)) / sum(lines) AS avg_price"),
        F.sum("promo_items_sold").alias("promo_items_sold"),
    )
    all_periods_df = spark.range(1, len(periods) + 1, numPartitions=1).toDF("period_no")
    report_df = (
        all_periods_df.join(order_metrics, "period_no", "left")
        .join(sales_metrics, "period_no", "left")
        .selectExpr(period_name_expr, "*")
    )
    count_columns = ["orders", "distinct_items_sold", "units_sold", "promo_items_sold"]
    return cast_decimals_to_double(report_df.fillna(0, count_columns)).orderBy(
        "period_no"
    )


def _with_stored_facts(shop: Shop, warehouse: Warehouse) -> Shop:
    missing_tables = warehouse.tables(
        name for name in _REQUIRED_TABLES if name not in shop.stored
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda name=name: missing_tables[name].overwrite(shop.dataset(name))
            for name in missing_tables
        ],
    )
    return replace(shop, stored={**shop.stored, **missing_tables})
