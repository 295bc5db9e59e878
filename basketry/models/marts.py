"""The daily category and item marts.

Revenue is at list price. Promotion metrics include every item in an order that contains at least
one promoted item, not just the promoted items themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from basketry.functions.exact import exact_divide
from basketry.functions.times import format_date_key
from basketry.operators.joins import estimate_memory_bytes, lookup_join, with_join_hint

_RATIO_COLUMNS = (
    f"{exact_divide('revenue', 'units_sold', 3)} AS avg_unit_price",
    f"{exact_divide('promo_units_sold', 'units_sold', 3)} AS promo_unit_share",
    f"{exact_divide('promo_orders', 'orders', 3)} AS promo_order_share",
)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day and item as input to both marts, keeping the item name if present.

    Flagging one row per (order, item) and per (order, category) turns distinct order counts into
    plain sums. Sales rows are already partitioned by order, so flagging needs no shuffle, and order
    keys stay out of the shuffle for the daily aggregation.
    """
    category_window = "OVER (PARTITION BY purchase_key, category ORDER BY item_key)"
    flagged_sales = sales.selectExpr(
        "*",
        f"row_number() {category_window} = 1 AS opens_category",
        f"row_number() {category_window} = rank() {category_window} AS opens_item",
    )
    listing_columns = [
        name for name in ("item_name_en", "category") if name in sales.columns
    ]
    return flagged_sales.groupBy("order_date", "item_key", *listing_columns).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        count_if("opens_item").alias("orders"),
        expr("sum(IF(is_promo_order, quantity, 0)) AS promo_units_sold"),
        expr("count_if(opens_item AND is_promo_order) AS promo_orders"),
        count_if("opens_category").alias("category_orders"),
        expr("count_if(opens_category AND is_promo_order) AS category_promo_orders"),
    )


def with_item_names(
    totals: DataFrame, item_names: DataFrame, compact_key: Column
) -> DataFrame:
    """Restore item keys and names on `daily_totals` that were aggregated with `compact_key` as the item_key."""
    item_lookup = item_names.withColumn("item_code", compact_key)
    encoded_totals = totals.withColumnRenamed("item_key", "item_code")
    joined_df = lookup_join(
        encoded_totals,
        with_join_hint(item_lookup, estimate_memory_bytes(item_lookup)),
        ["item_code"],
    )
    leading_columns = ("order_date", "item_key", "item_name_en")
    return joined_df.selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(leading_columns)}, item_code)"
    )


def category_days(totals: DataFrame) -> DataFrame:
    """Roll up `daily_totals` by day and category. Null categories form one group per day with a null key."""
    return (
        totals.groupBy("order_date", "category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("category_orders").alias("orders"),
            count("item_key").alias("distinct_items_sold"),
            F.sum("promo_units_sold").alias("promo_units_sold"),
            F.sum("category_promo_orders").alias("promo_orders"),
        )
        .selectExpr(
            f"concat(category, '_', {format_date_key('order_date')}) AS category_date_key",
            "*",
            *_RATIO_COLUMNS,
        )
    )


def item_days(totals: DataFrame) -> DataFrame:
    """Build the item mart from `daily_totals`, with one row per day and item."""
    key_expr = (
        f"concat(item_key, '_', {format_date_key('order_date')}) AS item_date_key"
    )
    return totals.selectExpr(
        key_expr, "* EXCEPT (category_orders, category_promo_orders)", *_RATIO_COLUMNS
    )
