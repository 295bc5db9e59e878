"""Build the order-item fact table from three streams, where prices and promotions may arrive after the sale.

Lateness is unbounded, so watermarked streaming state cannot be used. All order lines, prices and promotions
are stored in ledger tables instead. Each batch prices its own lines and restates existing lines whose item
and date are affected by its new prices or promotions. Unpriced lines stay in their ledger until a price arrives.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, struct
from pyspark.sql.streaming import StreamingQuery

from basketry import defaults
from basketry.functions.times import cast_to_date
from basketry.models import dimensions, facts, staging
from basketry.models.facts import ORDER_TIME
from basketry.models.offers import build_offer_timeline
from basketry.operators.coverage import find_covered_intervals, join_covering_interval
from basketry.operators.joins import lookup_join, anti_join_on_keys
from basketry.session import run_concurrently
from basketry.sources.scratch import materialize
from basketry.sources.table import Table
from basketry.streaming.follower import MicroBatch, Follower

ITEM_FACT = "fct_purchases_items"
SOURCES = ("purchase_logs_raw", "item_logs_raw", "promos_raw")

_LINE_COLUMNS = ["purchase_key", ORDER_TIME, "item_key", "quantity"]
_PRICE_COLUMNS = ["item_key", "valid_from_utc", "price_including_vat"]
_PROMOTION_COLUMNS = [
    "item_key",
    "promo_start_utc",
    "promo_end_utc",
    "discount_in_percentage",
]


def stream_item_fact(
    orders_df: DataFrame,
    item_logs_df: DataFrame,
    promos_df: DataFrame,
    runner: Follower,
) -> StreamingQuery:
    """Maintain the order-item fact table so that after each batch it reflects all input received so far."""
    fact_table = runner.table(ITEM_FACT, dated_by=ORDER_TIME)
    line_ledger = runner.table(f"{ITEM_FACT}_lines", dated_by=ORDER_TIME)
    price_ledger = runner.table(f"{ITEM_FACT}_prices")
    promo_ledger = runner.table(f"{ITEM_FACT}_promotions")

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(fact_table):
            return
        new_orders_df, new_item_logs_df, new_promos_df = (
            batch.rows.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in batch.rows.columns
        )
        item_versions_df = dimensions.parse_item_versions(
            staging.filter_valid_item_logs(new_item_logs_df)
        )
        promo_periods_df = dimensions.build_promotions(
            staging.filter_valid_promos(new_promos_df), defaults.AS_OF_TIME
        )
        append_tasks = [
            partial(_append_order_lines, batch, line_ledger, new_orders_df),
            partial(
                _append_new_rows,
                batch,
                price_ledger,
                item_versions_df.select(_PRICE_COLUMNS).filter(
                    "price_including_vat > 0"
                ),
            ),
            partial(
                _append_new_rows,
                batch,
                promo_ledger,
                promo_periods_df.select(_PROMOTION_COLUMNS),
            ),
        ]
        run_concurrently(fact_table.spark, append_tasks)

        restated_df = _lines_to_restate(line_ledger, price_ledger, promo_ledger)
        lines_to_price_df = restated_df.union(line_ledger.last_added())
        (min_order_date,) = lines_to_price_df.selectExpr(
            f"min({cast_to_date(ORDER_TIME)})"
        ).first()
        item_keys_df = lines_to_price_df.select("item_key").distinct()
        history_dfs = (
            lookup_join(table.read(), item_keys_df, ["item_key"], "left_semi")
            for table in (price_ledger, promo_ledger)
        )
        priced_df = build_offer_timeline(
            *history_dfs, since=min_order_date, with_listings=False
        ).at(lines_to_price_df, ORDER_TIME)
        fact_df = facts.build_item_fact(facts.explode_discounts(priced_df))
        fact_table.merge(
            fact_df,
            ["purchase_key", "item_key"],
            batch.stamp,
            min_order_date,
            outdated=restated_df,
        )

    streams = {"purchase": orders_df, "item_log": item_logs_df, "promo": promos_df}
    tagged_streams = [
        stream_df.select(struct("*").alias(name)) for name, stream_df in streams.items()
    ]
    return runner.start(
        ITEM_FACT,
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        ),
        process_batch,
    )


def _append_order_lines(batch: MicroBatch, ledger: Table, landed: DataFrame) -> None:
    orders_df = staging.stage_orders(landed)
    if ledger.exists():
        (min_order_date,) = (
            staging.with_order_time(landed)
            .selectExpr(f"min({cast_to_date(ORDER_TIME)})")
            .first()
        )
        orders_df = (
            orders_df.join(
                ledger.read(since=min_order_date).hint("merge"),
                "purchase_key",
                "left_anti",
            )
            if min_order_date
            else orders_df
        )
    batch.append(ledger, facts.explode_order_lines(orders_df).select(_LINE_COLUMNS))


def _append_new_rows(batch: MicroBatch, ledger: Table, rows: DataFrame) -> None:
    """Append distinct rows not yet in the ledger. The ledger is never broadcast, as it is far larger in memory than on disk."""
    new_rows_df = (
        anti_join_on_keys(rows, ledger.read().hint("merge"), rows.columns)
        if ledger.exists()
        else rows
    )
    batch.append(ledger, new_rows_df.distinct())


def _changed_periods(price_ledger: Table, promo_ledger: Table) -> DataFrame:
    """Return each item's disjoint date intervals affected by the latest commits. A price applies through the next price's date."""
    new_prices_df = price_ledger.last_added().selectExpr(
        "item_key", "valid_from_utc", "true AS is_new"
    )
    price_history_df = lookup_join(
        price_ledger.read(),
        new_prices_df.select("item_key").distinct(),
        ["item_key"],
        "left_semi",
    )
    next_price_date_expr = (
        "lead(day, 1, DATE'9999-12-31') OVER (PARTITION BY item_key ORDER BY day)"
    )
    price_periods_df = (
        new_prices_df.union(
            price_history_df.selectExpr("item_key", "valid_from_utc", "false")
        )
        .groupBy("item_key", expr(f"{cast_to_date('valid_from_utc')} AS day"))
        .agg(bool_or("is_new").alias("is_new"))
        .selectExpr("*", f"{next_price_date_expr} + 1 AS until")
        .filter("is_new")
        .drop("is_new")
    )
    promo_periods_df = promo_ledger.last_added().selectExpr(
        "item_key", cast_to_date("promo_start_utc"), cast_to_date("promo_end_utc")
    )
    return materialize(
        find_covered_intervals(
            price_periods_df.union(promo_periods_df), "item_key", "day", "until"
        ),
        "changed-periods",
    )


def _lines_to_restate(
    line_ledger: Table, price_ledger: Table, promo_ledger: Table
) -> DataFrame:
    """Return order lines from earlier batches that are affected by the newly added prices and promotions."""
    if line_ledger.last_kept().isEmpty():
        return line_ledger.last_kept()
    changed_periods_df = _changed_periods(price_ledger, promo_ledger)
    (min_start_date,) = changed_periods_df.selectExpr("min(run_start)").first()
    affected_lines_df = join_covering_interval(
        line_ledger.last_kept(since=min_start_date or date.max),
        changed_periods_df,
        "item_key",
        ORDER_TIME,
        "left_semi",
    )
    return materialize(affected_lines_df, "restated-lines")
