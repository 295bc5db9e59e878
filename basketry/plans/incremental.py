"""Incremental loads that insert rows past a high watermark or with new keys.

These loads are cheap because they never update existing rows. The trade-off is that late-arriving
rows at or before the watermark are dropped, and stored flags, prices and open intervals keep their
initial values. The loads in `basketry.plans.repairs` correct this.

The `*_incremental` jobs replay two loads using the landing tables' arrival times: an initial load
of the data that landed before `first_load`, then an incremental load with all data visible.
"""

import logging
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from basketry import defaults
from basketry.functions.exact import cast_decimals_to_double
from basketry.functions.times import as_date, literal
from basketry.models.shop import Shop
from basketry.plans.warehouse import TABLES, Run, Warehouse
from basketry.plans.waves import MARTS, TableLoad, load_in_stages
from basketry.sources.raw import Landing
from basketry.sources.table import Table

log = logging.getLogger(__name__)


def watermark(table: Table) -> date | datetime | None:
    """Return the maximum stored date or timestamp, or None if there is no data. Reads only the latest partition."""
    months = table.months()
    return (
        table.read(since=months[-1]).selectExpr(f"max({table.dated_by})").first()[0]
        if months
        else None
    )


def load_table(shop: Shop, warehouse: Warehouse, name: str) -> None:
    """Load one table incrementally: date-partitioned tables by watermark, the catalog and promotions by new key."""
    table = warehouse.table(name)
    key = TABLES[name].key
    if name == "dim_customer":
        table.overwrite(shop.dim_customer)
    elif not table.dated_by:
        table.insert_new(shop.dataset(name), key)
    elif (high_watermark := watermark(table)) is None:
        table.overwrite(shop.dataset(name))
    else:
        start_date = as_date(high_watermark)
        new_rows = (
            replace(shop, since=start_date)
            .dataset(name)
            .filter(f"{table.dated_by} > {literal(high_watermark)}")
        )
        table.merge(new_rows, key, since=start_date)
    log.info("Loaded %s", name)


def load_warehouse(landing: Landing, warehouse: Warehouse, clock: datetime) -> None:
    """Run the scheduled incremental load, computing each table from its upstream tables as currently stored."""
    watermarks = [watermark(warehouse.table(name)) for name in MARTS]
    load_in_stages(
        Run(landing, clock),
        warehouse,
        load_table,
        marts_since=None if None in watermarks else min(watermarks),
    )


def replayed_loads(
    spark: SparkSession, source: str, first_load: datetime
) -> tuple[Shop, Shop]:
    """Return the shop as of `first_load` and in its current state."""
    return Shop(Landing(spark, source, landed_before=first_load), first_load), Shop(
        Landing(spark, source)
    )


def replay(
    spark: SparkSession,
    source: str,
    target: str | None,
    first_load: datetime,
    name: str,
    load_fn: TableLoad = load_table,
) -> DataFrame:
    """Replay both loads of one table, each directly from the landing tables, and return the stored result."""
    warehouse = Warehouse(spark, target)
    for shop in replayed_loads(spark, source, first_load):
        with shop.landing.sized_shuffles():
            load_fn(shop, warehouse, name)
    return cast_decimals_to_double(warehouse.table(name).read())


def warehouse_incremental_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Replay two scheduled loads of the whole warehouse and return each table's row count and control total."""
    warehouse = Warehouse(spark, target)
    for shop in replayed_loads(spark, source, first_load):
        load_warehouse(shop.landing, warehouse, shop.clock)
    return warehouse.summary()


def dim_item_history_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Append versions after the watermark to the item history; existing open versions are not closed."""
    return replay(spark, source, target, first_load, "dim_item_history").drop(
        "payload_json"
    )


def dim_item_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Insert new items into the catalog; existing items are not updated."""
    return replay(spark, source, target, first_load, "dim_item")


def dim_promo_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Insert new promotion windows; existing windows keep their discounts and current flag."""
    return replay(spark, source, target, first_load, "dim_promo")


def fct_purchases_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Append orders after the watermark to the order fact table."""
    return replay(spark, source, target, first_load, "fct_purchases")


def fct_purchases_items_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Append the lines of orders after the watermark to the order-item fact table."""
    return replay(spark, source, target, first_load, "fct_purchases_items")


def rep_category_performance_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Append days after the watermark to the category mart."""
    return replay(spark, source, target, first_load, "rep_category_performance")


def rep_item_performance_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Append days after the watermark to the item mart."""
    return replay(spark, source, target, first_load, "rep_item_performance")
