"""Behavioural customer segments."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from basketry import defaults
from basketry.functions.exact import cast_decimals_to_double
from basketry.plans.warehouse import open_shop
from basketry.reports.customers import engagement
from basketry.sources.scratch import materialize

RFM_FEATURES = {
    "recency": "recency_days",
    "log_frequency": "ln(frequency)",
    "log_spend": "log1p(greatest(monetary, 0))",
}

# K-means tries up to this many seeds, stopping once the unexplained share of variance is within the threshold.
MAX_INITIALIZATIONS = 5
GOOD_FIT_THRESHOLD = 0.25


def customer_segments(
    spark: SparkSession, source: str, as_of: date = defaults.YEAR_END, segments: int = 5
) -> DataFrame:
    """Return each customer's recency, frequency, spend and k-means segment, numbered from 0 (least engaged)."""
    customers = materialize(
        engagement(open_shop(spark, source).order_headers, as_of), "engagement"
    )
    stat_exprs = (
        f"array(avg({expr}), stddev_pop({expr}))" for expr in RFM_FEATURES.values()
    )
    num_customers, *feature_stats = customers.selectExpr(
        "count(*)", *stat_exprs
    ).first()
    if not num_customers:
        return cast_decimals_to_double(customers.selectExpr("*", "0L AS segment"))

    standardised = [
        f"({expr} - {mean}D) / {stddev or 1}D AS {name}"
        for (name, expr), (mean, stddev) in zip(RFM_FEATURES.items(), feature_stats)
    ]
    assembler = VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="features")
    features = assembler.transform(customers.selectExpr("*", *standardised))
    model = _fit_best_kmeans(
        features, segments, total_variance=num_customers * len(RFM_FEATURES)
    )
    engagement_scores = [
        frequency + spend - recency
        for recency, frequency, spend in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(engagement_scores)), key=engagement_scores.__getitem__
    )
    segment_expr = f"array_position(array({', '.join(map(str, ranked_clusters))}), prediction) - 1 AS segment"
    return cast_decimals_to_double(
        model.transform(features).selectExpr(*customers.columns, segment_expr)
    )


def _fit_best_kmeans(
    features: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    models = {}
    for seed in range(MAX_INITIALIZATIONS):
        model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.005).fit(features)
        empty_clusters = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        models[empty_clusters, cost] = model
        if not empty_clusters and cost <= GOOD_FIT_THRESHOLD * total_variance:
            break
    return models[min(models)]
