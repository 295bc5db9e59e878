"""Audits of the item log and the promotions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from basketry.functions.exact import cast_decimals_to_double
from basketry.functions.times import cast_to_date
from basketry.models.dimensions import UNKNOWN_BRAND
from basketry.models.offers import find_promoted_periods
from basketry.plans.warehouse import open_shop

# Versions tied on timestamp, log ID and price share a price type, so no payload tie-breaker is needed.
_LAST_PRICE = (
    "max(struct(valid_from_utc, log_item_id, price_including_vat, price_type))"
)


def conflicting_log_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return log IDs shared by multiple item versions, with statistics on their prices."""
    return cast_decimals_to_double(
        open_shop(spark, source)
        .versions.groupBy("log_item_id", col("price_including_vat").alias("price"))
        .agg(count("*").alias("at_price"))
        .groupBy("log_item_id")
        .agg(
            F.sum("at_price").alias("versions"),
            count("*").alias("distinct_prices"),
            expr("sum(IF(price > 0, at_price, 0)) AS positive_versions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            expr("count(*) > 1 AS differs_in_price"),
        )
        .filter("versions > 1")
    )


def item_quality_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag items that ever lacked a brand, never had a positive price, or have no valid current price."""
    return (
        open_shop(spark, source)
        .versions.groupBy("item_key")
        .agg(
            expr(f"bool_or(brand_name = '{UNKNOWN_BRAND}') AS has_unknown_brand"),
            expr("bool_and(price_type != 'positive') AS never_positive_price"),
            expr(f"{_LAST_PRICE}.price_type AS current_price_type"),
            count("*").alias("versions"),
        )
        .filter(
            "has_unknown_brand OR never_positive_price OR current_price_type != 'positive'"
        )
    )


def price_type_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count total and current item versions by price type."""
    return (
        open_shop(spark, source)
        .versions.groupBy("item_key", "price_type")
        .agg(count("*").alias("versions"), expr(f"{_LAST_PRICE} AS last_of_type"))
        .selectExpr(
            "*",
            "last_of_type = max(last_of_type) OVER (PARTITION BY item_key) AS is_current",
        )
        .groupBy("price_type")
        .agg(
            F.sum("versions").alias("versions"),
            count_if("is_current").alias("current_versions"),
        )
    )


def vat_rates_in_use(spark: SparkSession, source: str) -> DataFrame:
    """Count versions and distinct items for each VAT rate in the item history, including null."""
    return (
        open_shop(spark, source)
        .versions.groupBy("vat_percentage")
        .agg(
            count("*").alias("versions"), count_distinct("item_key").alias("item_count")
        )
    )


def promo_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Return periods when an item's promotions overlap, which can duplicate its rows in the item fact table."""
    return find_promoted_periods(
        open_shop(spark, source).dim_promo, at_least=2
    ).selectExpr(
        "item_key",
        f"{cast_to_date('run_start')} AS overlap_start",
        f"{cast_to_date('run_end')} AS overlap_end",
        "max_depth AS max_promos",
    )
