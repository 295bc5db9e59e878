"""Staging layer: parse timestamps, deduplicate and filter out invalid rows. No business logic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from basketry.functions.text import read_time
from basketry.operators.joins import fits_broadcast
from basketry.sources.scratch import materialize

_ORDER_TIME_EXPR = read_time("time_order_received_utc")
_LOG_TIME_EXPR = read_time("time_log_created_utc")
_POSITION_BYTES = 128

# Event time expression for each landing table. Promotions use their start date.
EVENT_TIMES = {
    "purchase_logs_raw": _ORDER_TIME_EXPR,
    "item_logs_raw": _LOG_TIME_EXPR,
    "promos_raw": "CAST(promo_start_date AS TIMESTAMP_NTZ)",
}

# Rejection reason expression for each landing table. Evaluates to null for valid rows.
REJECTION_REASONS = {
    "purchase_logs_raw": f"CASE WHEN {_ORDER_TIME_EXPR} IS NULL THEN 'unreadable_time' END",
    "item_logs_raw": f"""
        CASE WHEN item_key IS NULL THEN 'missing_item_key'
             WHEN {_LOG_TIME_EXPR} IS NULL THEN 'unreadable_time' END""",
    "promos_raw": """
        CASE WHEN item_key IS NULL THEN 'missing_item_key'
             WHEN promo_start_date IS NULL OR promo_end_date IS NULL THEN 'missing_date' END""",
}


def get_rejected_rows(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Return the raw landing rows that staging rejects, with an added `reason` column."""
    return raw_df.selectExpr("*", f"{REJECTION_REASONS[table_name]} AS reason").filter(
        "reason IS NOT NULL"
    )


def with_order_time(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("time_order_received_utc", expr(_ORDER_TIME_EXPR))


def with_log_time(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("time_log_created_utc", expr(_LOG_TIME_EXPR))


def stage_orders(raw_df: DataFrame) -> DataFrame:
    """Return one row per valid order. Rows sharing a purchase_key are duplicates, so any one can be kept."""
    deduplicated_df = (
        _deduplicate_orders(raw_df)
        if "log_position" in raw_df.columns
        else raw_df.dropDuplicates(["purchase_key"])
    )
    return with_order_time(deduplicated_df).filter(
        "time_order_received_utc IS NOT NULL"
    )


def filter_valid_item_logs(raw_df: DataFrame) -> DataFrame:
    """Keep log rows with an item key and a valid timestamp, for jobs that do not need deduplication."""
    return with_log_time(raw_df).filter(
        "item_key IS NOT NULL AND time_log_created_utc IS NOT NULL"
    )


def stage_item_logs(raw_df: DataFrame) -> DataFrame:
    """Return one row per item version, deduplicated on event id, item, timestamp and payload."""
    return _deduplicate_by_first_arrival(filter_valid_item_logs(raw_df))


def filter_valid_promos(raw_df: DataFrame) -> DataFrame:
    """Keep promotion rows with an item key and both dates, without deduplicating."""
    return raw_df.filter(
        "item_key IS NOT NULL AND promo_start_date IS NOT NULL AND promo_end_date IS NOT NULL"
    )


def stage_promos(raw_df: DataFrame) -> DataFrame:
    """Return one row per promotion, deduplicated on item, dates, label and discount text."""
    return _deduplicate_by_first_arrival(filter_valid_promos(raw_df))


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders. If few key hashes repeat, use a broadcast anti join on log position to avoid shuffling orders."""
    hashed_keys = orders.selectExpr(
        "purchase_key", "log_position", "xxhash64(purchase_key) AS code"
    )
    duplicate_hashes = materialize(
        hashed_keys.groupBy("code").count().filter("count > 1"), "repeated-orders"
    )
    (candidate_count,) = duplicate_hashes.selectExpr("coalesce(sum(count), 0)").first()
    if not fits_broadcast(orders.sparkSession, candidate_count * _POSITION_BYTES):
        return orders.dropDuplicates(["purchase_key"])
    duplicates = (
        hashed_keys.join(broadcast(duplicate_hashes), "code", "left_semi")
        .selectExpr(
            "log_position",
            "row_number() OVER (PARTITION BY purchase_key ORDER BY log_position) AS copy",
        )
        .filter("copy > 1")
    )
    duplicate_positions = broadcast(
        materialize(duplicates.select("log_position"), "copies")
    )
    return orders.join(duplicate_positions, "log_position", "left_anti").select(
        orders.columns
    )


def _deduplicate_by_first_arrival(df: DataFrame) -> DataFrame:
    dedup_columns = [name for name in df.columns if name != "landed_at"]
    return df.groupBy(*dedup_columns).agg(F.min("landed_at").alias("landed_at"))
