"""Test physical plan properties that affect performance on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr

from basketry.models import facts
from basketry.models.shop import Shop
from basketry.operators import timeline
from basketry.operators.joins import lookup_join, size_aware_lookup_join
from basketry.plans.warehouse import TABLES
from basketry.quality import suites
from basketry.quality.rules import evaluate
from basketry.reports import orders
from basketry.sources.raw import Landing


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_model_plans_avoid_broadcast_cartesian_python_and_single_partition(
    spark, small_shop, plan, no_broadcasts
):
    shop = Shop(Landing(spark, small_shop))
    for name in TABLES:
        plan_text = plan(shop.dataset(name))
        assert not [
            keyword
            for keyword in ("Broadcast", "Cartesian", "Python", "SinglePartition")
            if keyword in plan_text
        ], name


def test_report_scan_prunes_unused_columns(spark, small_shop, plan):
    read_schema = "struct<purchase_key:string,time_order_received_utc:string,total_basket_value:decimal(12,2)>"
    assert f"ReadSchema: {read_schema}" in plan(
        orders.revenue_monthly(spark, small_shop)
    )


def test_incremental_load_pushes_down_start_date_filter(spark, small_shop, plan):
    recent_df = Shop(
        Landing(spark, small_shop), since=date(2023, 10, 1)
    ).fct_purchases_items
    assert "GreaterThanOrEqual(time_order_received_utc,2023-10-01)" in plan(recent_df)


def test_skew_join_applies_to_aggregated_lookup(spark, settings, plan, no_broadcasts):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    lines_df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 0) AS key", "id"
    )
    lookup_df = spark.range(1000).groupBy(expr("id DIV 2 AS key")).count()
    joined_df = lookup_join(lines_df, lookup_df, ["key"]).selectExpr("sum(id + count)")
    joined_df.collect()
    assert "skew=true" in plan(joined_df)


def test_core_checks_do_not_rescan_landing_tables_after_staging(
    spark, small_shop, plan
):
    shop = Shop(Landing(spark, small_shop))
    assert plan(shop.parsed_orders).count("purchase_logs_raw") == 1
    assert not re.search(
        "(?i)_raw|parse_?json",
        plan(evaluate(suites.CORE_RULES, shop.with_shared_sources().dataset)),
    )


@pytest.mark.parametrize("name_length, is_broadcast", [(10, True), (5000, False)])
def test_lookup_broadcast_depends_on_measured_size(
    spark, small_shop, settings, plan, name_length, is_broadcast
):
    settings("spark.sql.autoBroadcastJoinThreshold", "100k")
    catalog_df = spark.range(500).selectExpr(
        "string(id) AS item_key",
        f"repeat('n', {name_length}) || id AS item_name_en",
        "'Dips' AS category",
        "TIMESTAMP_NTZ'2023-01-01' AS valid_from",
    )
    name_history = timeline.build_timeline(
        catalog_df, "item_key", {"item_name_en": "max(item_name_en)"}
    )
    lines_df = catalog_df.selectExpr(
        "item_key",
        "item_key AS purchase_key",
        f"valid_from AS {facts.ORDER_TIME}",
        *(
            f"1 AS {name}"
            for name in (
                "quantity",
                "item_price_at_purchase",
                "was_on_promo",
                "discount_in_percentage",
            )
        ),
    )
    orders_df = lines_df.selectExpr(
        "purchase_key", "'ann' AS customer_key", "false AS is_promo_order"
    )
    for joined_df in (
        name_history.at(lines_df, facts.ORDER_TIME),
        facts.sales_from_facts(lines_df, orders_df, catalog_df),
    ):
        assert (
            bool(re.search(r"BroadcastExchange\nInput .*item_name_en", plan(joined_df)))
            == is_broadcast
        )


def test_hot_key_is_distributed_across_partitions_without_aqe(
    spark, settings, no_broadcasts
):
    settings("spark.sql.adaptive.enabled", "false")
    timestamp_expr = "TIMESTAMP_NTZ'2023-01-01' + make_dt_interval(0, 0, int(id))"
    lines_df = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, id % 1000, 0) AS key", f"{timestamp_expr} AS sold_at"
    )
    prices_df = spark.range(1000).selectExpr(
        "id AS key", "TIMESTAMP_NTZ'2022-01-01' AS valid_from", "id + 1 AS price"
    )
    price_history = timeline.build_timeline(prices_df, "key", {"price": "max(price)"})
    for joined_df in (
        price_history.at(lines_df, "sold_at"),
        size_aware_lookup_join(lines_df, prices_df, "key", spread_by="id"),
    ):
        by_partition = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).groupBy("task")
        row_counts = [
            count
            for _, count in by_partition.agg(
                expr("count_if(price = key + 1)")
            ).collect()
        ]
        assert sum(row_counts) == 60_000 and max(row_counts) < 20_000
