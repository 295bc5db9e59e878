"""Order basket audits for unknown items, unpriced lines and mismatched order totals."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from basketry.functions.documents import basket_lines
from basketry.functions.exact import cast_decimals_to_double
from basketry.functions.text import strip
from basketry.models.facts import ORDER_TIME
from basketry.plans.warehouse import open_shop

# The largest difference, in euros, that still counts as a match.
TOLERANCE = Decimal("0.05")


def basket_reconcile_plain(
    spark: SparkSession, source: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Count orders whose line totals differ from the recorded basket value.

    Only orders with at least one priced line and no promoted lines are checked.
    """
    return (
        open_shop(spark, source)
        .offered_lines.groupBy("purchase_key", "total_basket_value")
        .agg(
            expr("sum(quantity * price) AS gross"),
            expr("count_if(size(discounts) > 0) AS promoted_lines"),
        )
        .filter("gross IS NOT NULL AND promoted_lines = 0")
        .selectExpr(
            "count(*) AS checked_orders",
            f"count_if(abs(gross - total_basket_value) > {tolerance}) AS mismatched_non_promo_orders",
        )
    )


def basket_reconcile_promo(
    spark: SparkSession, source: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return orders whose recorded value differs from the discounted total of their item fact rows.

    Each line has one fact row per distinct discount, and each row counts once per active promotion, so
    overlapping promotions show up as mismatches. The fan-out is computed with multipliers instead of extra rows.
    """
    line_value = "quantity * price * greatest(size(discounts), 1)"
    promo_count = "aggregate(discounts, 0L, (total, d) -> total + d.windows)"
    percent_off = "aggregate(discounts, 0L, (total, d) -> total + d.windows * coalesce(d.discount_in_percentage, 0))"
    shop = open_shop(spark, source)
    return cast_decimals_to_double(
        shop.offers_under(shop.dim_promo)
        .at(shop.lines, ORDER_TIME)
        .filter("price IS NOT NULL")
        .groupBy("purchase_key", col("total_basket_value").alias("recorded"))
        .agg(
            expr(f"sum({line_value} * greatest({promo_count}, 1)) AS gross"),
            expr(f"sum({line_value} * coalesce({percent_off}, 0)) * 0.01 AS discount"),
        )
        .filter(f"abs(gross - discount - recorded) > {tolerance}")
        .selectExpr(
            "purchase_key",
            "recorded AS recorded_basket_value",
            "gross - discount AS discounted_basket_value",
            "gross AS gross_basket_value",
            "round(gross - discount - recorded, 2) AS value_difference",
        )
    )


def basket_unknown_items(spark: SparkSession, source: str) -> DataFrame:
    """Return entries in the orders' comma-separated item lists that are missing from the catalog."""
    shop = open_shop(spark, source)
    keys = shop.orders.selectExpr(
        f"explode(array_distinct({basket_lines('item_basket_description')}.item_key)) AS key"
    )
    return (
        keys.groupBy("key")
        .agg(count("*").alias("orders"))
        .selectExpr("explode(split(key, ',')) AS entry", "orders")
        .groupBy(expr(f"{strip('entry')} AS item_key"))
        .agg(F.sum("orders").alias("invalid_item_rows"))
        .join(shop.dim_item, "item_key", "left_anti")
    )


def unpriced_basket_lines(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the unpriced order lines dropped from the item fact table, by item and with the reason."""
    shop = open_shop(spark, source)
    reasons = shop.dim_item.selectExpr(
        "item_key",
        "IF(current_price_including_vat IS NULL, 'never_priced', 'not_yet_priced') AS reason",
    )
    return (
        shop.listed_lines.filter("price IS NULL")
        .groupBy("purchase_key", ORDER_TIME, "item_key")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
        .groupBy("item_key")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            count("*").alias("orders"),
            F.min(ORDER_TIME).alias("first_order_utc"),
            F.max(ORDER_TIME).alias("last_order_utc"),
        )
        .join(reasons, "item_key", "left")
        .selectExpr(
            "item_key",
            "coalesce(reason, 'unknown_item') AS reason",
            "* EXCEPT (item_key, reason)",
        )
    )
