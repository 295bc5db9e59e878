"""Data profiling across warehouse layers: row counts, key uniqueness and data loss during loads."""

from datetime import timedelta
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, expr

from basketry import defaults
from basketry.functions.exact import cast_decimals_to_double
from basketry.functions.text import to_sql_literals
from basketry.functions.times import cast_to_date, interval
from basketry.models import staging
from basketry.models.facts import ORDER_TIME
from basketry.plans.warehouse import open_shop

PROFILED_KEYS = {
    "purchase_logs_raw": "purchase_key",
    "item_logs_raw": "log_item_id",
    "promos_raw": "item_key",
    "dim_customer": "customer_key",
    "dim_item_history": "log_item_id",
    "dim_item": "item_key",
    "dim_promo": "promo_key",
    "fct_purchases": "purchase_key",
    "fct_purchases_items": "purchase_item_key",
    "rep_category_performance": "category_date_key",
    "rep_item_performance": "item_date_key",
}

# Keys whose uniqueness is not enforced by the models.
REPEATABLE_KEYS = {
    "purchase_logs_raw": "purchase_key",
    "item_logs_raw": "log_item_id",
    "dim_item_history": "item_history_key",
    "dim_promo": "promo_key",
    "fct_purchases_items": "purchase_item_key",
}


def dataset_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, distinct keys and distinct items in every landing table, dimension, fact and mart.

    Only the sources are shared. Materializing the sales would compute all the mart metrics, which
    profiling does not need.
    """
    shop = open_shop(spark, source).with_shared_sources()
    item_datasets = [
        name for name in PROFILED_KEYS if "item_key" in shop.dataset(name).columns
    ]

    def count_values(name: str, key: str) -> DataFrame:
        stack_args = (
            f"2, true, {key}, false, item_key"
            if name in item_datasets
            else f"1, true, {key}"
        )
        values_df = shop.dataset(name).selectExpr(
            f"'{name}' AS dataset", f"stack({stack_args}) AS (is_key, value)"
        )
        return values_df.groupBy(*values_df.columns).agg(
            count_if("is_key").alias("copies")
        )

    placeholder_df = spark.sql(
        f"SELECT explode(array({to_sql_literals(PROFILED_KEYS)})), NULL, NULL, 0L"
    )
    item_count = f"IF(dataset IN ({to_sql_literals(item_datasets)}), count(value) FILTER (WHERE NOT is_key), NULL)"
    return (
        reduce(
            DataFrame.union,
            [*starmap(count_values, PROFILED_KEYS.items()), placeholder_df],
        )
        .groupBy("dataset")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("count(value) FILTER (WHERE is_key) AS distinct_keys"),
            expr(f"{item_count} AS distinct_items"),
        )
    )


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate key values with their occurrence counts."""
    shop = open_shop(spark, source)

    def find_duplicates(name: str, key: str) -> DataFrame:
        keys = shop.dataset(name).selectExpr(
            f"'{name}' AS dataset", f"{key} AS key_value"
        )
        return (
            keys.groupBy(*keys.columns)
            .agg(count("key_value").alias("copies"))
            .filter("copies > 1")
        )

    return reduce(DataFrame.union, starmap(find_duplicates, REPEATABLE_KEYS.items()))


def landing_health_daily(
    spark: SparkSession,
    source: str,
    late_after: timedelta = defaults.LATE_ARRIVAL_THRESHOLD,
) -> DataFrame:
    """Report landed, rejected and late row counts and the latest event time per landing table and day."""
    landing = open_shop(spark, source).landing

    def read_event_times(table: str, event_time: str) -> DataFrame:
        valid_event_time = f"IF({staging.REJECTION_REASONS[table]} IS NULL, {event_time}, NULL) AS event_time"
        return landing.read(table).selectExpr(
            f"'{table}' AS dataset", "landed_at", valid_event_time
        )

    return (
        reduce(DataFrame.union, starmap(read_event_times, staging.EVENT_TIMES.items()))
        .groupBy("dataset", expr(f"{cast_to_date('landed_at')} AS landing_date"))
        .agg(
            count("*").alias("rows_landed"),
            expr("count_if(event_time IS NULL) AS rows_rejected"),
            expr(
                f"count_if(landed_at - event_time > {interval(late_after)}) AS rows_late"
            ),
            F.max("event_time").alias("newest_event_utc"),
        )
    )


def watermark_loss_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the orders and basket value that a daily load with a strict watermark would miss, by landing date."""
    shop = open_shop(spark, source)
    landing_date = expr(cast_to_date("landed_at"))
    orders = shop.orders.withColumn("landing_date", landing_date)
    prior_days_window = (
        "OVER (ORDER BY landing_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # There is one row per calendar day, so the unpartitioned window and the broadcast both stay small.
    watermarks = (
        staging.with_order_time(shop.landing.read("purchase_logs_raw"))
        .groupBy(landing_date.alias("landing_date"))
        .agg(F.max(ORDER_TIME).alias("newest"))
        .selectExpr("landing_date", f"max(newest) {prior_days_window} AS watermark_utc")
    )
    is_lost = f"{ORDER_TIME} <= watermark_utc"
    return cast_decimals_to_double(
        orders.join(broadcast(watermarks), "landing_date")
        .groupBy("landing_date", "watermark_utc")
        .agg(
            count("*").alias("orders_landed"),
            expr(f"count_if({is_lost}) AS orders_lost"),
            expr(
                f"coalesce(sum(IF({is_lost}, total_basket_value, NULL)), 0) AS basket_value_lost"
            ),
        )
    )
