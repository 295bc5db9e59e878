"""Streaming jobs that consume the order log.

An order may arrive months late and be duplicated in any later batch, so no watermark can bound the
deduplication state, and Spark's built-in deduplication would send all copies of an order to one task.
The aggregating jobs track processed orders in a ledger table instead. Duplicates are exact copies,
including `landed_at`, so a batch is checked only against ledger rows within its own `landed_at` range.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from basketry import defaults
from basketry.functions.times import cast_to_date, hour_of, interval, literal
from basketry.models import dimensions, facts, staging
from basketry.models.facts import ORDER_TIME
from basketry.operators.joins import estimate_memory_bytes, with_keys_in
from basketry.operators.timeline import Timeline
from basketry.session import run_concurrently, scaled_shuffle_partitions
from basketry.sources.table import Table
from basketry.streaming.follower import MicroBatch, Follower

ORDER_FACT = "fct_purchases"
CUSTOMERS = "dim_customer"
CATEGORY_DAYS = "category_days"
ORDER_HOURS = "order_hours"
LATE_ORDERS = "late_orders"


def stream_order_fact(
    orders_df: DataFrame, runner: Follower, promo_periods_df: DataFrame
) -> StreamingQuery:
    """Load new orders into the order fact table, flag them using `promo_periods_df`, and quarantine malformed rows.

    A duplicate order is identical to the stored one, so an insert-only merge is sufficient.
    """
    fact_table = runner.table(ORDER_FACT, dated_by=ORDER_TIME)
    quarantine_table = runner.warehouse.quarantine("streamed_orders")

    def insert_new_orders(batch: MicroBatch) -> None:
        min_order_date = (
            staging.with_order_time(batch.rows)
            .selectExpr(f"min({cast_to_date(ORDER_TIME)})")
            .first()[0]
        )
        fact_df = facts.orders_with_baskets(
            staging.stage_orders(batch.rows), promo_periods_df
        )
        fact_table.insert_new(fact_df, ["purchase_key"], since=min_order_date)

    def process_batch(batch: MicroBatch) -> None:
        rejected_df = staging.get_rejected_rows(batch.rows, "purchase_logs_raw")
        run_concurrently(
            fact_table.spark,
            [
                lambda: insert_new_orders(batch),
                lambda: batch.append(quarantine_table, rejected_df),
            ],
        )

    return runner.start(ORDER_FACT, orders_df, process_batch)


def stream_customers(orders_df: DataFrame, runner: Follower) -> StreamingQuery:
    """Maintain each customer's first and last order time, order count and returning-customer flag."""
    customers_table = runner.table(CUSTOMERS)
    keys = ["customer_key"]
    aggregations = {
        "first_purchase_date": "min",
        "last_purchase_date": "max",
        "total_purchases": "sum",
    }

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(customers_table):
            return
        incoming_df = dimensions.customers(
            _record_new_orders(batch, runner, CUSTOMERS, ["customer_key", ORDER_TIME])
        )
        combined_df = (
            incoming_df.unionByName(
                with_keys_in(customers_table.read(), incoming_df, keys)
            )
            if customers_table.exists()
            else incoming_df
        )
        updated_df = _aggregate_totals(combined_df, keys, aggregations).selectExpr(
            "*", "total_purchases > 1 AS is_returning_customer"
        )
        customers_table.merge(updated_df, keys, batch.stamp)

    return runner.start(CUSTOMERS, orders_df, process_batch)


def stream_daily_category_sales(
    orders_df: DataFrame, runner: Follower, offers: Timeline
) -> StreamingQuery:
    """Maintain revenue, units sold and order count per day and category, using prices from `offers`.

    If the input comes from `with_log_positions`, deduplication avoids shuffling the baskets, and order lines
    carry their order's log position instead of its key.
    """
    daily_table = runner.table(CATEGORY_DAYS)
    keys = ["order_date", "category"]
    aggregations = {"revenue": "sum", "units_sold": "sum", "orders": "sum"}
    ledger = _ledger(runner, CATEGORY_DAYS)

    def aggregate_by_order_and_category(
        batch: MicroBatch, new_orders_df: DataFrame
    ) -> DataFrame:
        if "log_position" in new_orders_df.columns:
            new_orders_df = new_orders_df.withColumn(
                "purchase_key", col("log_position")
            )
        lines_df = offers.at(
            facts.explode_order_lines(new_orders_df),
            ORDER_TIME,
            partial(facts.lines_per_item, batch.rows),
        )
        metrics = (
            F.sum("revenue").alias("revenue"),
            F.sum("quantity").alias("units_sold"),
            expr("1L AS orders"),
        )
        return (
            facts.sales_from_lines(lines_df)
            .groupBy("purchase_key", *keys)
            .agg(*metrics)
        )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(daily_table):
            return
        with scaled_shuffle_partitions(
            batch.rows.sparkSession,
            estimate_memory_bytes(batch.rows) + offers.size_in_bytes,
        ):
            new_orders_df = _exclude_recorded_orders(
                staging.stage_orders(batch.rows),
                batch,
                ledger,
                again=batch.is_in(ledger),
            )
            batch.append(ledger, new_orders_df.select("purchase_key", "landed_at"))
            _merge_totals(
                batch,
                daily_table,
                aggregate_by_order_and_category(batch, new_orders_df),
                keys,
                aggregations,
            )

    return runner.start(CATEGORY_DAYS, orders_df, process_batch)


def stream_hourly_orders(
    orders_df: DataFrame,
    runner: Follower,
    late_after: timedelta = defaults.LATE_ARRIVAL_THRESHOLD,
) -> StreamingQuery:
    """Maintain order count, basket value and maximum delivery distance per hour.

    Orders that land more than `late_after` after their order time count only as late and go to a separate table.
    """
    hourly_table = runner.table(ORDER_HOURS)
    late_orders_table = runner.table(LATE_ORDERS)
    aggregations = {
        "orders": "sum",
        "basket_value": "sum",
        "max_delivery_distance_m": "max",
        "late_orders": "sum",
    }
    is_late = f"landed_at - {ORDER_TIME} > {interval(late_after)}"

    def process_batch(batch: MicroBatch) -> None:
        columns = [ORDER_TIME, "total_basket_value", "delivery_distance_line_meters"]
        new_orders_df = _record_new_orders(batch, runner, ORDER_HOURS, columns)
        metrics_df = new_orders_df.selectExpr(
            f"{hour_of(ORDER_TIME)} AS hour_start",
            f"IF({is_late}, 0, 1) AS orders",
            f"IF({is_late}, 0, coalesce(total_basket_value, 0)) AS basket_value",
            f"IF({is_late}, NULL, delivery_distance_line_meters) AS max_delivery_distance_m",
            f"IF({is_late}, 1, 0) AS late_orders",
        )
        run_concurrently(
            hourly_table.spark,
            [
                lambda: _merge_totals(
                    batch, hourly_table, metrics_df, ["hour_start"], aggregations
                ),
                lambda: batch.append(late_orders_table, new_orders_df.filter(is_late)),
            ],
        )

    return runner.start(ORDER_HOURS, orders_df, process_batch)


def _ledger(runner: Follower, stream_name: str) -> Table:
    return runner.table(f"{stream_name}_ledger", dated_by="landed_at")


def _record_new_orders(
    batch: MicroBatch, runner: Follower, stream_name: str, columns: Sequence[str]
) -> DataFrame:
    """Append the batch's new orders to the stream's ledger and return them. A retry returns the same rows."""
    ledger = _ledger(runner, stream_name)
    if not batch.is_in(ledger):
        new_orders_df = _exclude_recorded_orders(
            staging.stage_orders(batch.rows), batch, ledger
        )
        batch.append(
            ledger, new_orders_df.select("purchase_key", "landed_at", *columns)
        )
    return ledger.last_added()


def _exclude_recorded_orders(
    orders_df: DataFrame, batch: MicroBatch, ledger: Table, again: bool = False
) -> DataFrame:
    """Drop orders recorded by earlier batches. Set `again` on a retry if this batch made the ledger's latest commit."""
    if not ledger.exists():
        return orders_df
    min_landed_at, max_landed_at = batch.rows.selectExpr(
        "min(landed_at)", "max(landed_at)"
    ).first()
    if min_landed_at is None:
        return orders_df
    read_ledger = ledger.last_kept if again else ledger.read
    recorded_df = read_ledger(since=min_landed_at.date()).filter(
        f"landed_at BETWEEN {literal(min_landed_at)} AND {literal(max_landed_at)}"
    )
    return (
        orders_df
        if recorded_df.isEmpty()
        else orders_df.join(recorded_df.hint("merge"), "purchase_key", "left_anti")
    )


def _merge_totals(
    batch: MicroBatch,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
) -> None:
    """Merge rows into an aggregate table. It grows with time rather than order volume, so a full overwrite is cheapest."""
    if not batch.is_in(table):
        combined_df = (
            df.unionByName(table.read(), allowMissingColumns=True)
            if table.exists()
            else df
        )
        table.overwrite(_aggregate_totals(combined_df, keys, aggregations), batch.stamp)


def _aggregate_totals(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(
            expr(f"{agg_func}({column}) AS {column}")
            for column, agg_func in aggregations.items()
        )
    )
