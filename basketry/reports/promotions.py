"""Promotion usage and sales uplift reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, expr

from basketry.functions.exact import exact_divide, cast_decimals_to_double
from basketry.functions.times import cast_to_date, in_date_range
from basketry.models.exposure import build_item_phases
from basketry.models.facts import ORDER_TIME
from basketry.operators.quantiles import with_quantile_scores
from basketry.plans.warehouse import open_shop
from basketry.sources.scratch import materialize


def promo_units_daily(
    spark: SparkSession, source: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily units sold of items on promotion, optionally filtered to dates in [`start`, `end`)."""
    promo_sales_df = open_shop(spark, source, start).sales.filter(
        f"was_on_promo AND {in_date_range('order_date', start, end)}"
    )
    return (
        promo_sales_df.groupBy("order_date")
        .agg(F.sum("quantity").alias("promo_items_sold"))
        .orderBy("order_date")
    )


def promo_reach(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of known customers who have ordered a promoted item."""
    return cast_decimals_to_double(
        open_shop(spark, source)
        .orders_with_baskets.groupBy("customer_key")
        .agg(bool_or("is_promo_order").alias("used_promo"))
        .filter("customer_key IS NOT NULL")
        .selectExpr(
            "count(*) AS total_customers", "count_if(used_promo) AS promo_customers"
        )
        .selectExpr(
            "*",
            f"{exact_divide('promo_customers', 'total_customers', 2)} AS pct_customers_using_promos",
        )
    )


def promo_order_split(spark: SparkSession, source: str) -> DataFrame:
    """Count orders and distinct customers, grouped by whether the order contained a promoted item."""
    return (
        open_shop(spark, source)
        .orders_with_baskets.groupBy("is_promo_order")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_key").alias("customers"),
        )
        .orderBy("is_promo_order")
    )


def promo_uplift(
    spark: SparkSession, source: str, baseline_days: int = 28
) -> DataFrame:
    """Compare an item's daily units in each promotion window with those in the preceding `baseline_days`.

    Avoids a range join between sales and windows, since a popular item may have thousands of windows. Instead,
    units are the differences between the item's running totals at baseline start, promotion start and promotion end.
    """
    shop = open_shop(spark, source)
    promo_keys = ["item_key", "promo_start_date", "promo_end_date"]
    boundary_dates_expr = f"array(date_sub(promo_start_date, {baseline_days}), promo_start_date, promo_end_date)"
    boundaries_df = (
        shop.dim_promo.filter("promo_length_days > 0")
        .selectExpr(
            "item_key",
            f"{cast_to_date('promo_start_utc')} AS promo_start_date",
            f"{cast_to_date('promo_end_utc')} AS promo_end_date",
        )
        .distinct()
        .selectExpr("*", f"posexplode({boundary_dates_expr}) AS (reading, day)")
    )
    sales_df = shop.lines.selectExpr(
        "item_key", f"{cast_to_date(ORDER_TIME)} AS day", "quantity"
    )
    boundary_events_df = boundaries_df.selectExpr(
        "item_key", "day", "IF(reading = 1, promo_end_date, NULL) AS promoted_until"
    )
    prior_days_window = "OVER (PARTITION BY item_key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_totals_df = (
        sales_df.unionByName(boundary_events_df, allowMissingColumns=True)
        .groupBy("item_key", "day")
        .agg(
            F.sum("quantity").alias("units"),
            F.max("promoted_until").alias("promoted_until"),
        )
        .selectExpr(
            "item_key",
            "day",
            f"coalesce(sum(units) {prior_days_window}, 0) AS units_before",
            f"max(promoted_until) {prior_days_window} AS promoted_until",
        )
    )
    uplift_expr = f"promo_units / datediff(promo_end_date, promo_start_date) / (baseline_units / {baseline_days})"
    return (
        boundaries_df.join(running_totals_df, ["item_key", "day"])
        .groupBy(*promo_keys)
        .agg(
            expr("sum(units_before * array(0, -1, 1)[reading]) AS promo_units"),
            expr("sum(units_before * array(-1, 1, 0)[reading]) AS baseline_units"),
            expr(
                f"count_if(reading = 1 AND promoted_until > date_sub(day, {baseline_days})) > 0 AS follows_promo"
            ),
        )
        .selectExpr(
            "* EXCEPT (follows_promo)",
            f"IF(baseline_units > 0, {uplift_expr}, NULL) AS uplift_ratio",
            "follows_promo AS baseline_has_promo",
        )
    )


def promo_lift_by_strength(
    spark: SparkSession, source: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return promotion coverage and lift by item strength.

    Strength is the item's sales velocity quintile (1 is the lowest) on alternate non-promotion days. The remaining
    non-promotion days give the baseline for expected units on promotion days. Using the same days for both would
    inflate the lift of the lowest-ranked items through regression to the mean. Items missing either sample,
    such as those always on promotion, are grouped into a separate row with a null strength.
    """

    def sum_non_promo(metric: str) -> str:
        return f"sum({metric}) FILTER (WHERE phase != 'promo')"

    velocity_expr = f"1e12 * try_divide({sum_non_promo('even_units')}, {sum_non_promo('even_orders')})"
    baseline_rate_expr = f"try_divide({sum_non_promo('units - even_units')}, {sum_non_promo('orders - even_orders')})"
    promo_total_exprs = (
        f"sum(IF(phase = 'promo', {metric}, 0)) AS promo_{metric}"
        for metric in ("days", "orders", "units")
    )
    item_rates = build_item_phases(open_shop(spark, source), start, end).groupBy(
        "item_key"
    )
    item_rates = materialize(
        item_rates.agg(
            *map(
                expr,
                [
                    f"{velocity_expr} AS pace",
                    f"{baseline_rate_expr} AS rate",
                    *promo_total_exprs,
                ],
            )
        ),
        "item-rates",
    )
    scored_df = with_quantile_scores(
        item_rates.filter("pace + rate IS NOT NULL"), {"strength": "pace"}, levels=5
    )
    return (
        scored_df.unionByName(
            item_rates.filter("pace + rate IS NULL").drop("rate"),
            allowMissingColumns=True,
        )
        .groupBy("strength")
        .agg(
            count("*").alias("items"),
            expr("count_if(promo_days > 0) AS promoted_items"),
            F.sum("promo_days").alias("promo_days"),
            F.sum("promo_units").alias("promo_units"),
            expr("sum(rate * promo_orders) AS expected_units"),
        )
        .selectExpr("*", "try_divide(promo_units, expected_units) AS lift")
        .orderBy("strength")
    )
