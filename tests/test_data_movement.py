"""Tests for shuffle and broadcast behavior, based on the query plans of each job's writes."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from basketry import session
from basketry.affinity import network
from basketry.learning import forecast, recommendations
from basketry.operators.coverage import join_covering_interval
from basketry.operators.joins import with_keys_in
from basketry.quality.rules import Rules, evaluate
from basketry.sources import raw
from basketry.sources.scratch import materialize
from basketry.sources.table import Table
from basketry.streaming.follower import MicroBatch
from basketry.streaming.orders import (
    CATEGORY_DAYS,
    _exclude_recorded_orders,
    stream_daily_category_sales,
)
from tests.expected import rows
from tests.shops import item_log, order, promo, write_shop


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(plans: list[str], *columns: str, by: str = "Exchange") -> int:
    """Count the plan nodes of type `by` (shuffles by default) whose input includes all the given columns."""
    inputs = re.findall(rf"\) {by}\nInput .*", "\n".join(plans))
    return sum(
        all(re.search(rf"\b{name}#", line) for name in columns) for line in inputs
    )


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a synthetic shop with a few duplicate orders and some duplicate line items."""
    orders = [
        order(
            f"o{n}",
            f"2023-0{6 + n % 2}-1{n % 5} 10:00:00",
            [(f"i{n % k}", 1) for k in (2, 3, 7)],
            f"c{n % 50}",
        )
        for n in range(90)
    ]
    logs = [
        item_log(f"i{n}", "2023-01-01 00:00:00", n + 1, category=f"kind {n % 3}")
        for n in range(7)
    ]
    promos = [promo(f"i{n}", "2023-06-11", "2023-07-12", str(10 * n)) for n in (2, 5)]
    return write_shop(
        tmp_path_factory.mktemp("shop"), orders + orders[:3], logs, promos, orders[5:7]
    )


def test_forecast_does_not_broadcast_promo_days(spark, shop, written):
    assert (
        forecast.category_demand_forecast(spark, shop, date(2023, 7, 1)).count()
        == 3 * 31
    )
    demand_plans = [plan for plan in written if "category_weight" in plan]
    assert demand_plans and count_shuffles(demand_plans, by="BroadcastExchange") == 0


@pytest.mark.parametrize(
    "how, expected", [("left_semi", range(1, 300, 2)), ("left_anti", range(0, 300, 2))]
)
def test_long_intervals_are_not_broadcast_despite_small_file_size(
    spark, settings, how, expected
):
    settings("spark.sql.autoBroadcastJoinThreshold", "50k")
    bounds = (
        "TIMESTAMP_NTZ'2023-01-01' AS run_start",
        "TIMESTAMP_NTZ'9999-01-01' AS run_end",
    )
    intervals_df = materialize(
        spark.range(1, 600, 2).selectExpr("id AS item", *bounds), "runs"
    )
    lines_df = spark.range(300).selectExpr(
        "id AS item", "TIMESTAMP_NTZ'2023-06-01' AS sold_at"
    )
    joined_df = join_covering_interval(lines_df, intervals_df, "item", "sold_at", how)
    assert (
        count_shuffles([explain_plan(joined_df)], "run_start", by="BroadcastExchange")
        == 0
    )
    assert sorted(row.item for row in joined_df.collect()) == list(expected)


def test_merge_drops_fully_replaced_partition_without_rewrite(spark, tmp_path, written):
    days_df = spark.range(40).selectExpr("DATE'2023-01-01' + int(id) AS day")
    table = Table(spark, str(tmp_path), dated_by="day")
    table.overwrite(days_df.selectExpr("day", "0 AS amount"))
    table.merge(
        days_df.filter("day <= '2023-02-01'").selectExpr("day", "1 AS amount"), ["day"]
    )
    assert not [plan for plan in written if "LeftAnti" in plan]
    assert tuple(table.read().selectExpr("count(*)", "sum(amount)").first()) == (40, 32)


@pytest.mark.parametrize("partition_size, shuffles", [("1k", 0), ("64m", 1)])
def test_only_small_writes_are_repartitioned_by_month(
    spark, tmp_path, settings, written, partition_size, shuffles
):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_size)
    source = Table(spark, str(tmp_path / "100% of it"))
    target = Table(spark, str(tmp_path / "dated"), dated_by="day")
    source.overwrite(
        spark.range(1000).selectExpr("id", "DATE'2023-01-01' + int(id % 60) AS day")
    )
    target.overwrite(source.read())
    assert count_shuffles(written) == shuffles
    assert (target.read().count(), len(target.months())) == (1000, 3)


def test_candidates_are_shuffled_only_for_large_accounts(
    spark, shop, written, monkeypatch
):
    baseline = rows(recommendations.item_recommendations(spark, shop))
    assert baseline and count_shuffles(written, "customer_key", "score") == 0
    monkeypatch.setattr(recommendations, "LARGE_ACCOUNT", 3)
    assert rows(recommendations.item_recommendations(spark, shop)) == baseline
    assert count_shuffles(written, "customer_key", "score") == 1


def test_quality_checks_shuffle_values_once(spark):
    tables = {
        "parents": spark.range(5),
        "children": spark.range(16).selectExpr("id % 8 AS id"),
    }
    results_df = evaluate(
        {"children": Rules(unique="id", relationships={"id": "parents"})}, tables.get
    )
    assert count_shuffles([explain_plan(results_df)], "value") == 1
    assert rows(results_df, "test_name", "failures") == [
        ("not_null", 0),
        ("relationships", 6),
        ("unique", 8),
    ]


@pytest.fixture
def as_if_large(monkeypatch, settings):
    monkeypatch.setattr(raw, "_ROW_GROUP_BYTES", 0)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def reads_keys_with_baskets(plans: list[str]) -> bool:
    return any(
        re.search("ReadSchema: .*purchase_key.*item_basket_description", plan)
        for plan in plans
    )


def test_edges_are_partitioned_by_destination_item(spark, shop, written):
    ranks_df = network.co_purchase_item_rank(spark, shop, steps=1)
    assert ranks_df.selectExpr("sum(score)").first()[0] == pytest.approx(1)
    assert [
        plan
        for plan in written
        if "together#" in plan and "hashpartitioning(other#" in plan
    ]


def test_anti_join_is_skipped_when_ledger_has_no_rows_in_batch_range(spark, tmp_path):
    def make_order_df(key: str, day: int) -> DataFrame:
        return spark.sql(
            f"SELECT '{key}' AS purchase_key, TIMESTAMP_NTZ'2023-01-{day}' AS landed_at"
        )

    ledger = Table(spark, str(tmp_path), dated_by="landed_at")
    ledger.append(make_order_df("a", 10))
    new_df = make_order_df("b", 11)
    mixed_df = make_order_df("b", 11).union(make_order_df("a", 10))
    assert "LeftAnti" not in explain_plan(
        _exclude_recorded_orders(new_df, MicroBatch(new_df, {}), ledger)
    )
    assert rows(
        _exclude_recorded_orders(mixed_df, MicroBatch(mixed_df, {}), ledger),
        "purchase_key",
    ) == [("b",)]


@pytest.fixture
def partition_counts(monkeypatch, settings, written):
    """Configure too few shuffle partitions for the data and return a callable giving the counts used so far."""
    monkeypatch.setattr(session, "_PARTITION_BYTES", 8 * 1024)
    settings("spark.sql.shuffle.partitions", "2")
    return lambda: set(
        map(int, re.findall(r", (\d+)\), ENSURE_REQUIREMENTS", "\n".join(written)))
    )


@pytest.mark.parametrize("threshold", ["10m", "20", "-1"])
def test_large_merge_groups_only_keys_that_may_exist_in_target(
    spark, tmp_path, settings, monkeypatch, threshold
):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    row_counts = []

    def spy_with_keys_in(
        target_df: DataFrame, source_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        row_counts.append(source_df.count())
        return with_keys_in(target_df, source_df, keys)

    monkeypatch.setattr("basketry.sources.table.with_keys_in", spy_with_keys_in)
    table = Table(spark, str(tmp_path))
    key_expr = "md5(string(nullif(id, 0))) AS key"
    table.overwrite(
        spark.range(-3, 2, numPartitions=1).selectExpr(key_expr, "'old' AS age")
    )
    table.merge(spark.range(5000).selectExpr(key_expr, "'new' AS age"), ["key"])
    assert row_counts == [2]
    assert rows(table.read().groupBy("age").count()) == [("new", 5000), ("old", 3)]
