"""Product performance reports. Items with the same category and English name are grouped into one product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from basketry.functions.exact import mean, exact_divide, cast_decimals_to_double
from basketry.functions.times import cast_to_date, in_date_range
from basketry.models.facts import ORDER_TIME
from basketry.models.offers import BEST_DISCOUNT, ON_PROMO
from basketry.operators.quantiles import with_quantile_scores
from basketry.plans.warehouse import open_shop
from basketry.sources.scratch import materialize


def star_products(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """Return the `top` products by revenue, breaking ties by category and name."""
    products_df = _aggregate_by_product(
        spark, source, "sum(revenue) AS total_revenue", "sum(units_sold) AS total_units"
    )
    return cast_decimals_to_double(
        products_df.orderBy(desc("total_revenue"), "category", "item_name_en").limit(
            top
        )
    )


def product_promo_dependence(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's revenue and the unweighted mean of its items' daily promotion shares."""
    dependency_expr = f"{mean('promo_unit_share', 2)} AS promo_dependency"
    products_df = _aggregate_by_product(
        spark, source, dependency_expr, "sum(revenue) AS total_revenue"
    )
    sorted_df = products_df.orderBy(
        desc("promo_dependency"), "category", "item_name_en"
    )
    return cast_decimals_to_double(
        sorted_df.select(
            "item_name_en", "category", "promo_dependency", "total_revenue"
        )
    )


def price_volume_positioning(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's units sold and the unweighted mean of its items' daily unit prices."""
    avg_price_expr = f"{mean('avg_unit_price', 2)} AS avg_price"
    products_df = _aggregate_by_product(
        spark, source, avg_price_expr, "sum(units_sold) AS total_units"
    )
    return cast_decimals_to_double(
        products_df.orderBy(desc("avg_price"), "category", "item_name_en")
    )


def item_portfolio(
    spark: SparkSession, source: str, fragile_share: float = 0.3
) -> DataFrame:
    """Classify each item as star, steady, niche or fragile.

    An item is fragile if at least `fragile_share` of its units sold while that item was on promotion. Otherwise
    it is a star in the top revenue quintile of all items, niche in the bottom quintile, and steady in between.
    Unlike in the marts, each order line counts once, even if multiple discounts applied.
    """
    items_df = materialize(
        open_shop(spark, source)
        .offered_lines.filter("price IS NOT NULL")
        .groupBy("item_key", "latest_listing.item_name_en", "latest_listing.category")
        .agg(
            expr("sum(quantity * price) AS total_revenue"),
            expr(f"count(DISTINCT {cast_to_date(ORDER_TIME)}) AS active_days"),
            expr(
                exact_divide(f"sum(IF({ON_PROMO}, quantity, 0))", "sum(quantity)", 3)
            ).alias("promoted_share"),
        ),
        "portfolio",
    )
    role_expr = f"""CASE
        WHEN promoted_share >= {fragile_share} THEN 'fragile'
        WHEN revenue_score = 5 THEN 'star'
        WHEN revenue_score = 1 THEN 'niche'
        ELSE 'steady' END"""
    scored_df = with_quantile_scores(
        items_df, {"revenue_score": "total_revenue"}, levels=5
    )
    return cast_decimals_to_double(scored_df.selectExpr("*", f"{role_expr} AS role"))


def item_price_units_daily(
    spark: SparkSession, source: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return units sold and the unweighted mean list price across order lines, per item and day.

    Optionally filters to dates in [`start`, `end`). Rows are sorted by date, then by units descending.
    """
    return (
        open_shop(spark, source, start)
        .sales.filter(in_date_range("order_date", start, end))
        .groupBy("order_date", "item_key", "item_name_en")
        .agg(
            expr("CAST(sum(item_price_at_purchase) AS DOUBLE) / count(*) AS avg_price"),
            F.sum("quantity").alias("units_sold"),
        )
        .orderBy("order_date", desc("units_sold"), "item_key")
    )


def basket_line_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per order line with its list price and best discount at order time, including unpriced lines."""
    return cast_decimals_to_double(
        open_shop(spark, source).offered_lines.selectExpr(
            "purchase_key",
            ORDER_TIME,
            "item_key",
            "quantity",
            "price AS list_price",
            f"{ON_PROMO} AS was_on_promo",
            f"{BEST_DISCOUNT} AS best_discount",
        )
    )


def _aggregate_by_product(
    spark: SparkSession, source: str, *aggregates: str
) -> DataFrame:
    performance_df = open_shop(spark, source).rep_item_performance
    return performance_df.groupBy("category", "item_name_en").agg(
        *map(expr, aggregates)
    )
