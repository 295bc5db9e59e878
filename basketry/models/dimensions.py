"""The customer, item and promotion dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from basketry.functions.documents import (
    LEAF,
    truncate_json_decimals,
    json_amount,
    json_text,
    json_integer,
    parse_json,
)
from basketry.functions.text import (
    lower_case,
    plain_amount,
    read_time,
    read_whole_number,
    strip,
)
from basketry.functions.times import format_date_key, literal, second_digits
from basketry.operators.sequences import with_next_time

UNKNOWN_BRAND = "unknown_brand"

# Sort order of an item's versions: ascending, nulls first. The last two columns only break ties between duplicates.
VERSION_ORDER = ("valid_from_utc", "log_item_id", "price_including_vat", "payload_json")

_PAYLOAD_SHAPE = {
    "brand_name": LEAF,
    "item_category": LEAF,
    "weight_in_grams": LEAF,
    "time_item_created_in_source_utc": LEAF,
    "name": [{"lang": LEAF, "value": LEAF}],
    "price_attributes": [{"product_base_price": LEAF, "vat_rate_in_percent": LEAF}],
}


def customers(orders: DataFrame) -> DataFrame:
    """Aggregate lifetime metrics per customer. Orders without a customer form one row. Supports streaming."""
    return orders.groupBy("customer_key").agg(
        F.min("time_order_received_utc").alias("first_purchase_date"),
        F.max("time_order_received_utc").alias("last_purchase_date"),
        count("*").alias("total_purchases"),
        expr("count(*) > 1 AS is_returning_customer"),
    )


def parse_item_versions(item_logs: DataFrame) -> DataFrame:
    """Parse item attributes from each log row's JSON payload. Missing or malformed values are parsed as null."""
    pricing = "get(payload.price_attributes, 0)"
    english_name = "get(filter(payload.name, n -> string(n.lang) = 'en'), 0).value"
    price_label = f"coalesce({plain_amount('price_including_vat')}, 'missing')"
    return (
        item_logs.selectExpr(
            "*", f"{truncate_json_decimals('payload_json')} AS document"
        )
        .selectExpr("*", f"{parse_json('document', _PAYLOAD_SHAPE)} AS payload")
        .selectExpr(
            "*",
            f"{json_amount(f'{pricing}.product_base_price')} AS price_including_vat",
        )
        .selectExpr(
            f"concat_ws('_', item_key, {second_digits('time_log_created_utc')}, {price_label}) AS item_history_key",
            "log_item_id",
            "item_key",
            f"coalesce({json_text('payload.brand_name')}, '{UNKNOWN_BRAND}') AS brand_name",
            f"{json_text('payload.item_category')} AS category",
            f"{json_text(english_name)} AS item_name_en",
            "price_including_vat",
            f"{json_integer(f'{pricing}.vat_rate_in_percent')} AS vat_percentage",
            """CASE sign(price_including_vat) WHEN 1 THEN 'positive' WHEN 0 THEN 'zero' WHEN -1 THEN 'negative'
                    ELSE 'missing' END AS price_type""",
            f"{json_integer('payload.weight_in_grams')} AS weight_in_grams",
            f"{read_time('string(payload.time_item_created_in_source_utc)')} AS time_item_created_in_source_utc",
            "time_log_created_utc AS valid_from_utc",
            "payload_json",
        )
    )


def build_item_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: each version is valid until the item's next. Ties give empty intervals."""
    history_df = with_next_time(versions, "item_key", VERSION_ORDER, "valid_to_utc")
    return history_df.selectExpr("* EXCEPT (payload_json)", "payload_json")


def items(versions: DataFrame) -> DataFrame:
    """Build the current catalog from each item's latest attributes and latest positive price.

    Both use max aggregations, so the result is unaffected by duplicates or arrival order and supports
    streaming. All three price columns are null for an item that never had a positive price.
    """
    latest_expr = f"max(struct({', '.join(VERSION_ORDER)}, brand_name, category, item_name_en, weight_in_grams))"
    latest_price_expr = "max(IF(price_including_vat > 0, struct(valid_from_utc, price_including_vat), NULL))"
    return (
        versions.groupBy("item_key")
        .agg(expr(f"{latest_expr} AS latest"), expr(f"{latest_price_expr} AS priced"))
        .selectExpr(
            "item_key",
            "latest.brand_name",
            "latest.category",
            "latest.item_name_en",
            "latest.weight_in_grams",
            "priced.price_including_vat AS current_price_including_vat",
            "IF(priced IS NULL, NULL, false) AS has_no_positive_price",
            "priced.valid_from_utc AS price_effective_from_utc",
            "latest.valid_from_utc AS last_seen_in_logs_utc",
        )
    )


def is_promo_active(as_of: datetime) -> str:
    """Return a SQL predicate that checks whether a staged promotion is active at `as_of`."""
    as_of_date = literal(as_of.date())
    return f"promo_start_date <= {as_of_date} AND {as_of_date} < promo_end_date"


def build_promotions(staged_promos: DataFrame, as_of: datetime) -> DataFrame:
    """Build the promotion dimension with half-open UTC intervals, normalized labels and an active flag at `as_of`."""
    return staged_promos.selectExpr(
        f"concat_ws('_', item_key, {format_date_key('promo_start_date')}, {format_date_key('promo_end_date')}) AS promo_key",
        "item_key",
        "CAST(promo_start_date AS TIMESTAMP_NTZ) AS promo_start_utc",
        "CAST(promo_end_date AS TIMESTAMP_NTZ) AS promo_end_utc",
        f"{strip(lower_case('promo_type'))} AS promo_type",
        f"{read_whole_number('discount_in_percentage')} AS discount_in_percentage",
        f"{is_promo_active(as_of)} AS is_current_promo",
        "CAST(datediff(promo_end_date, promo_start_date) AS BIGINT) AS promo_length_days",
    )
