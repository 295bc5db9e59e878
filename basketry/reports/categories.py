"""Category performance reports: sales, promotion dependence, growth and seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, trunc

from basketry import defaults
from basketry.functions.exact import mean, exact_divide, cast_decimals_to_double
from basketry.functions.text import to_sql_literals
from basketry.functions.times import literal, truncate_to_month
from basketry.models.facts import ORDER_TIME
from basketry.models.offers import BEST_DISCOUNT
from basketry.plans.warehouse import open_shop

# The seasons in order, three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

GRAINS = ("day", "week", "month", "quarter", "year")


def category_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank categories by descending revenue, with their unit and order totals."""
    totals = (
        "sum(revenue) AS total_revenue",
        "sum(units_sold) AS total_units_sold",
        "sum(orders) AS total_orders",
    )
    return _aggregate_by_category(_read_category_mart(spark, source), *totals).orderBy(
        desc("total_revenue")
    )


def category_promo_dependence(spark: SparkSession, source: str) -> DataFrame:
    """Measure each category's promotion dependence as the unweighted means of its daily promotion shares."""
    return _aggregate_by_category(
        _read_category_mart(spark, source),
        "sum(revenue) AS total_revenue",
        f"{mean('promo_unit_share', 2)} AS avg_promo_unit_share",
        f"{mean('promo_order_share', 2)} AS avg_promo_order_share",
    ).orderBy(desc("avg_promo_unit_share"), "category")


def category_promo_split(spark: SparkSession, source: str) -> DataFrame:
    """Split each category's units sold between orders with and without a promoted item."""
    return _aggregate_by_category(
        _read_category_mart(spark, source),
        "sum(promo_units_sold) AS promo_units",
        "sum(units_sold - promo_units_sold) AS non_promo_units",
        f"{exact_divide('sum(promo_units_sold)', 'sum(units_sold)', 2)} AS promo_unit_ratio",
    ).orderBy(desc("promo_unit_ratio"), "category")


def category_star_fragile(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, promotion dependence and days with sales, to distinguish strong from fragile categories."""
    return _aggregate_by_category(
        _read_category_mart(spark, source),
        "sum(revenue) AS total_revenue",
        f"{mean('promo_unit_share', 2)} AS promo_dependency",
        "count(*) AS active_days",
    ).orderBy(desc("total_revenue"), "category")


def category_half_year_growth(
    spark: SparkSession, source: str, split_date: date = defaults.MID_YEAR
) -> DataFrame:
    """Compare mean monthly revenue before `split_date` and from it onwards. Months without sales are skipped."""
    h1_revenue = f"IF(month < {literal(split_date)}, revenue, NULL)"
    h2_revenue = f"IF(month < {literal(split_date)}, NULL, revenue)"
    # The difference between the two means, multiplied by both month counts.
    growth_numerator = f"sum({h2_revenue}) * count({h1_revenue}) - sum({h1_revenue}) * count({h2_revenue})"
    return _aggregate_by_category(
        _monthly_revenue(spark, source),
        f"{mean(h1_revenue, 2)} AS avg_monthly_revenue_h1",
        f"{mean(h2_revenue, 2)} AS avg_monthly_revenue_h2",
        f"{exact_divide(growth_numerator, f'count({h1_revenue}) * count({h2_revenue})', 2)} AS absolute_growth",
        f"{exact_divide(growth_numerator, f'sum({h1_revenue}) * count({h2_revenue})', 2)} AS growth_rate",
    ).orderBy(desc("growth_rate"), "category")


def category_momentum(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's mean month-over-month revenue change, skipping months without sales."""
    # Successive changes add up to the last month's revenue minus the first month's.
    avg_change = exact_divide(
        "max_by(revenue, month) - min_by(revenue, month)", "count(*) - 1", 2
    )
    momentum = _aggregate_by_category(
        _monthly_revenue(spark, source), f"{avg_change} AS avg_monthly_change"
    )
    return momentum.filter("avg_monthly_change IS NOT NULL").orderBy(
        desc("avg_monthly_change"), "category"
    )


def category_season(spark: SparkSession, source: str) -> DataFrame:
    """Return mean daily revenue by category and season, skipping days without sales."""
    season = expr(
        f"array({to_sql_literals(SEASONS)})[CAST(month(order_date) % 12 DIV 3 AS INT)] AS season"
    )
    daily_mean = expr(f"{mean('revenue', 2)} AS avg_revenue")
    seasonal_revenue = (
        _read_category_mart(spark, source).groupBy("category", season).agg(daily_mean)
    )
    return cast_decimals_to_double(seasonal_revenue).orderBy("category", "season")


def sales_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate category sales by day, week, month, quarter and year, with exact order and customer counts.

    Sales are pre-aggregated by day, category and customer, then repartitioned by customer and category, so the
    fan-out to the five grains is never shuffled. Each partition key has at most one row per calendar day.
    """
    starts = {
        grain: "order_date" if grain == "day" else f"trunc(order_date, '{grain}')"
        for grain in GRAINS
    }
    periods = ", ".join(
        f"struct('{grain}' AS grain, {start} AS period_start)"
        for grain, start in starts.items()
    )
    totals = [F.sum(name).alias(name) for name in ("revenue", "units_sold")]
    return cast_decimals_to_double(
        open_shop(spark, source)
        .with_anonymous_orders()
        .sales.withColumnRenamed("quantity", "units_sold")
        .repartition("order_date", "customer_key", "category")
        .groupBy("purchase_key", "order_date", "customer_key", "category")
        .agg(*totals)
        .groupBy("order_date", "customer_key", "category")
        .agg(*totals, count("*").alias("orders"))
        .repartition("customer_key", "category")
        .selectExpr("*", f"inline(array({periods}))")
        .groupBy("grain", "period_start", "category", "customer_key")
        .agg(*totals, F.sum("orders").alias("orders"))
        .groupBy("grain", "period_start", "category")
        .agg(
            *totals,
            F.sum("orders").alias("orders"),
            count("customer_key").alias("customers"),
        )
        .orderBy("grain", "period_start", "category")
    )


def net_revenue_as_sold(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly gross revenue, discount cost and net revenue by the item's category at the time of sale.

    Unlike in the marts, each line counts once, using the best active discount.
    """
    return cast_decimals_to_double(
        open_shop(spark, source)
        .offered_lines.filter("price IS NOT NULL")
        .groupBy(
            expr(f"{truncate_to_month(ORDER_TIME)} AS order_month"),
            col("listing.category").alias("category"),
        )
        .agg(
            F.sum("quantity").alias("units_sold"),
            expr("sum(quantity * price) AS gross_revenue"),
            expr(
                f"round(sum(quantity * price * coalesce({BEST_DISCOUNT}, 0)) * 0.01, 2) AS discount_cost"
            ),
        )
        .selectExpr("*", "gross_revenue - discount_cost AS net_revenue")
        .orderBy("order_month", "category")
    )


def _read_category_mart(spark: SparkSession, source: str) -> DataFrame:
    return open_shop(spark, source).rep_category_performance


def _monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    month = trunc("order_date", "MONTH").alias("month")
    return (
        _read_category_mart(spark, source)
        .groupBy("category", month)
        .agg(F.sum("revenue").alias("revenue"))
    )


def _aggregate_by_category(df: DataFrame, *agg_exprs: str) -> DataFrame:
    return cast_decimals_to_double(df.groupBy("category").agg(*map(expr, agg_exprs)))
