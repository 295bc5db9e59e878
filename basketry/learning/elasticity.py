"""Price elasticity of demand, based on the price paid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from basketry.functions.times import cast_to_date
from basketry.models.facts import ORDER_TIME
from basketry.models.offers import BEST_DISCOUNT
from basketry.plans.warehouse import open_shop

# Below this sum of squared log-price deviations, prices are effectively constant and elasticity is undefined.
MIN_PRICE_VARIATION = 1e-9


def category_price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate elasticity per category as the least-squares slope of log weekly units on log paid price.

    Item fixed effects keep price differences between items from being mistaken for a price
    response. Each item is reduced to its co-moments, which can be summed without a second pass.
    """
    return (
        open_shop(spark, source)
        .offered_lines.selectExpr(
            "*", f"price * (100 - coalesce({BEST_DISCOUNT}, 0)) AS paid_cents"
        )
        .filter("quantity > 0 AND paid_cents > 0")
        .groupBy(
            "item_key",
            "latest_listing.category",
            expr(f"trunc({cast_to_date(ORDER_TIME)}, 'WEEK') AS week"),
        )
        .agg(
            expr("ln(sum(quantity)) AS y"),
            expr(
                "ln(CAST(sum(quantity * paid_cents) AS DOUBLE) / sum(quantity) / 100) AS x"
            ),
        )
        .groupBy("item_key", "category")
        .agg(
            count("*").alias("weeks"),
            expr("regr_sxy(y, x) AS xy"),
            expr("regr_sxx(y, x) AS xx"),
        )
        .groupBy("category")
        .agg(
            F.sum("weeks").alias("observations"),
            expr(
                f"IF(sum(xx) < {MIN_PRICE_VARIATION}, NULL, sum(xy) / sum(xx)) AS elasticity"
            ),
        )
    )
