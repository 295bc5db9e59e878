"""Data test suites for each layer. Failures are non-blocking and are reported in the results and the log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from basketry.models import staging
from basketry.plans.warehouse import open_shop
from basketry.quality.rules import Rules, evaluate
from basketry.sources.scratch import materialize

log = logging.getLogger(__name__)

STAGING_RULES = {
    "item_logs_raw": Rules(
        not_null=["log_item_id", "item_key", "time_log_created_utc"]
    ),
    "promos_raw": Rules(
        not_null=[
            "promo_start_date",
            "promo_end_date",
            "item_key",
            "discount_in_percentage",
        ]
    ),
    "purchase_logs_raw": Rules(
        not_null=["time_order_received_utc", "purchase_key", "customer_key"],
        unique="purchase_key",
    ),
}

CORE_RULES = {
    "dim_customer": Rules(unique="customer_key"),
    "dim_item_history": Rules(
        nullable=[
            "price_including_vat",
            "weight_in_grams",
            "time_item_created_in_source_utc",
            "valid_to_utc",
            "payload_json",
        ],
        unique="item_history_key",
        accepted_values={"price_type": ["positive", "negative", "missing", "zero"]},
    ),
    "dim_item": Rules(unique="item_key"),
    "dim_promo": Rules(unique="promo_key", relationships={"item_key": "dim_item"}),
    "fct_purchases": Rules(
        unique="purchase_key", relationships={"customer_key": "dim_customer"}
    ),
    "fct_purchases_items": Rules(
        nullable=["discount_in_percentage"],
        unique="purchase_item_key",
        relationships={"purchase_key": "fct_purchases", "item_key": "dim_item"},
    ),
}

REPORTING_RULES = {
    "rep_category_performance": Rules(unique="category_date_key"),
    "rep_item_performance": Rules(
        unique="item_date_key", relationships={"item_key": "dim_item"}
    ),
}


def data_tests_staging(spark: SparkSession, source: str) -> DataFrame:
    """Test all rows of the three landing tables before quarantining. Unparseable timestamps count as null."""
    landing = open_shop(spark, source).landing
    parsed_sources = {
        "item_logs_raw": staging.with_log_time(landing.read("item_logs_raw")),
        "promos_raw": landing.read("promos_raw"),
        "purchase_logs_raw": staging.with_order_time(landing.read("purchase_logs_raw")),
    }
    return _report_outcomes("staging", evaluate(STAGING_RULES, parsed_sources.get))


def data_tests_core(spark: SparkSession, source: str) -> DataFrame:
    """Test the dimensions and facts for nulls, duplicate keys, orphaned rows and unknown price types."""
    return _report_outcomes(
        "core",
        evaluate(CORE_RULES, open_shop(spark, source).with_shared_sources().dataset),
    )


def data_tests_reporting(spark: SparkSession, source: str) -> DataFrame:
    """Test both marts for nulls, duplicate keys and unknown items."""
    shop = open_shop(spark, source)
    with shop.landing.sized_shuffles():
        return _report_outcomes(
            "reporting", evaluate(REPORTING_RULES, shop.with_shared_sales().dataset)
        )


def all_passed(results_df: DataFrame) -> bool:
    return results_df.filter("NOT passed").isEmpty()


def _report_outcomes(layer: str, results_df: DataFrame) -> DataFrame:
    results_df = materialize(results_df, f"{layer}-tests")
    if all_passed(results_df):
        log.info("Data tests of the %s layer: PASS", layer)
    else:
        log.warning("Data tests of the %s layer: FAIL", layer)
    return results_df
