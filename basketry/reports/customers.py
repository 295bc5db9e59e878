"""Customer reports: acquisition, retention and RFM scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, trunc

from basketry import defaults
from basketry.functions.exact import exact_divide, cast_decimals_to_double
from basketry.functions.times import literal, truncate_to_month
from basketry.operators.quantiles import with_quantile_scores
from basketry.plans.warehouse import open_shop
from basketry.sources.scratch import materialize


def returning_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the number and share of known customers who have ordered more than once."""
    customers = open_shop(spark, source).dim_customer.filter("customer_key IS NOT NULL")
    return customers.selectExpr(
        "count(*) AS total_customers",
        "count_if(is_returning_customer) AS returning_customers",
        "try_divide(count_if(is_returning_customer), count(*)) AS returning_customer_rate",
    )


def customers_by_returning(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer count and mean order count for one-time and returning customers."""
    return (
        open_shop(spark, source)
        .dim_customer.groupBy("is_returning_customer")
        .agg(
            count("*").alias("num_customers"),
            avg("total_purchases").alias("avg_purchases"),
        )
        .orderBy("is_returning_customer")
    )


def new_customers_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Count new customers by month of first purchase."""
    month = expr(f"{truncate_to_month('first_purchase_date')} AS first_purchase_month")
    customers_by_month = open_shop(spark, source).dim_customer.groupBy(month)
    return customers_by_month.agg(count("*").alias("new_customers")).orderBy(
        "first_purchase_month"
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    active_months = (
        open_shop(spark, source)
        .order_headers.filter("customer_key IS NOT NULL")
        .groupBy(
            "customer_key", trunc("time_order_received_date", "MONTH").alias("month")
        )
        .agg(count("*").alias("orders"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
    )
    months_since = expr(
        "CAST(round(months_between(month, cohort_month)) AS BIGINT) AS months_since"
    )
    return cast_decimals_to_double(
        active_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), F.sum("orders").alias("orders"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention_rate", expr(exact_divide("active_customers", "cohort_size", 3))
        )
        .orderBy("cohort_month", "months_since")
    )


def engagement(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each known customer's days since last order, order count and total spend."""
    return (
        orders.filter("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            expr(
                f"CAST(datediff({literal(as_of)}, max(time_order_received_date)) AS BIGINT) AS recency_days"
            ),
            count("*").alias("frequency"),
            expr("coalesce(sum(total_basket_value), 0) AS monetary"),
        )
    )


def customer_rfm(
    spark: SparkSession, source: str, as_of: date = defaults.YEAR_END
) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5 by the share of customers ranked lower."""
    customers = materialize(
        engagement(open_shop(spark, source).order_headers, as_of), "engagement"
    )
    measures = {
        "recency_score": "-recency_days",
        "frequency_score": "frequency",
        "monetary_score": "monetary",
    }
    return cast_decimals_to_double(with_quantile_scores(customers, measures, levels=5))
