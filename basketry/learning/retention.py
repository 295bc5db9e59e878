"""Customer retention prediction."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import defaults
from basketry.functions.times import epoch_micros, literal
from basketry.learning.backtest import BacktestResult
from basketry.models.facts import ORDER_TIME
from basketry.plans.warehouse import open_shop
from basketry.session import run_concurrently
from basketry.sources.scratch import materialize

log = logging.getLogger(__name__)

# Days added to each customer's tenure as smoothing, so that a single first order does not imply a high order rate.
PRIOR_DAYS = 30

# Half-life in days of the exponential decay in the `recent_orders` feature.
HALF_LIFE = 30

FEATURES = {
    "silence": "log1p(days_silent)",
    "pace": f"ln(orders / (days_known + {PRIOR_DAYS}))",
    "missed_orders": f"log1p(days_silent * orders / (days_known - days_silent + {PRIOR_DAYS}))",
    "momentum": "log1p(recent_orders)",
}

_MICROS_PER_DAY = 86_400_000_000


def customer_return_prediction(
    spark: SparkSession,
    source: str,
    cutoff: date = defaults.LAST_QUARTER_START,
    days: int = 92,
) -> DataFrame:
    """Return the probability that each customer known at `cutoff` orders within `days`, and the actual outcome."""
    return predict_retention(
        open_shop(spark, source).order_headers, cutoff, days
    ).reported()


def predict_retention(orders: DataFrame, cutoff: date, days: int) -> BacktestResult:
    """Predict retention with a logistic regression trained on a cutoff `days` earlier, whose labels are known.

    ROC AUC is compared with ranking by recency, and mean squared error with predicting the actual
    return rate for everyone. If the training labels lack either class, no model can be fitted: a fixed
    heuristic is used instead, a warning is logged, and `is_fitted` is false in the scores.
    """
    train_cutoff = cutoff - timedelta(days)
    features = materialize(
        _build_labelled_features(orders, [train_cutoff, cutoff], days), "histories"
    )
    train, holdout = (
        features.filter(f"cutoff = {literal(day)}") for day in (train_cutoff, cutoff)
    )
    is_fitted = train.select("returned").distinct().count() == 2
    if is_fitted:
        predictions = _with_return_probability(holdout, train)
    else:
        log.warning(
            "Customers known on %s all came back or all stayed away, so a fixed rule is used",
            train_cutoff,
        )
        predictions = holdout.selectExpr(
            "*", "exp(-missed_orders) AS return_probability"
        )
    scored = predictions.selectExpr(
        "customer_key",
        "return_probability",
        "returned",
        "CAST(returned AS DOUBLE) AS label",
        "-silence AS freshness",
    )
    scored = materialize(scored, "returns")
    errors = scored.selectExpr(
        "avg(pow(return_probability - label, 2)) AS model_squared_error",
        "var_pop(label) AS baseline_squared_error",
    )
    jobs = [
        errors.first,
        partial(_compute_auc, scored, "return_probability"),
        partial(_compute_auc, scored, "freshness"),
    ]
    squared_errors, model_auc, baseline_auc = run_concurrently(
        orders.sparkSession, jobs
    )
    scores = {
        "model_auc": model_auc,
        "baseline_auc": baseline_auc,
        **squared_errors.asDict(),
        "is_fitted": is_fitted,
    }
    return BacktestResult(
        "Return prediction", scored.drop("label", "freshness"), scores
    )


def _build_labelled_features(
    orders: DataFrame, cutoffs: list[date], days: int
) -> DataFrame:
    """Build one row per cutoff and customer, with features from earlier orders and the label from later ones."""
    age = f"({epoch_micros('CAST(cutoff AS TIMESTAMP_NTZ)')} - {epoch_micros(ORDER_TIME)}) / {_MICROS_PER_DAY}"
    return (
        orders.filter("customer_key IS NOT NULL")
        .selectExpr(
            "customer_key",
            ORDER_TIME,
            f"explode(array({', '.join(map(literal, cutoffs))})) AS cutoff",
        )
        .selectExpr("*", f"{age} AS age")
        .groupBy("cutoff", "customer_key")
        .agg(
            F.expr("count_if(age > 0) AS orders"),
            F.expr("min(age) FILTER (WHERE age > 0) AS days_silent"),
            F.max("age").alias("days_known"),
            F.expr(
                f"sum(pow(0.5, age / {HALF_LIFE})) FILTER (WHERE age > 0) AS recent_orders"
            ),
            F.expr(f"bool_or(age <= 0 AND age > -{days}) AS returned"),
        )
        .filter("orders > 0")
        .selectExpr(
            "cutoff",
            "customer_key",
            "returned",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def _with_return_probability(holdout: DataFrame, train: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = assembler.transform(train).selectExpr(
        "features", "CAST(returned AS DOUBLE) AS label"
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    predictions = model.transform(assembler.transform(holdout))
    return predictions.withColumn(
        "return_probability", vector_to_array("probability")[1]
    )


def _compute_auc(scored: DataFrame, ranking: str) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol=ranking, numBins=0).evaluate(
        scored
    )
