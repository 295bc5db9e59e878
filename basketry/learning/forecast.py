"""Daily demand forecasting per category.

    units = (level + trend) x weekday factor x (1 + promotion response x promotion pressure) x overlap

Level and trend are fitted per category. Weekday factors and the promotion response are pooled over
all categories and their full history, which stabilizes them for small categories. Pressure is the
category's mean discount, and overlap is the mean number of sales rows per order line; both are derived
from the planned promotions, with items weighted by their past sales.

All components are fitted with Huber loss, so a single outlier order cannot dominate the level.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from basketry import defaults
from basketry.functions.times import cast_to_date, literal, in_date_range
from basketry.learning.backtest import BacktestResult
from basketry.operators.joins import lookup_join
from basketry.plans.warehouse import open_shop
from basketry.sources.scratch import materialize

BASELINE_DAYS = 30

# Half-lives, in trading days, of the fast and slow moving averages whose difference gives the trend.
HALF_LIVES = {"quick": 14, "slow": 42}

# Recent unit volume at which the trend is shrunk by half, and the damping factor for extrapolating its slope.
TREND_UNITS = 200
TREND_DAMPING = 0.5

# Absolute error is minimized at the median, which for count data is about this far below the mean.
MEDIAN_GAP = 0.7

# Prior weights that shrink the weekday factors towards 1 and the promotion response towards 0.
WEEKDAY_PRIOR = 50
RESPONSE_PRIOR = 2

# The loss is quadratic within this many standard deviations of the centred rolling median, and linear beyond.
# Demand is assumed to vary by 20% from day to day, in addition to count noise.
HUBER_DEVIATIONS = 3
_DEVIATION_EXPR = "sqrt(pow(typical / 5, 2) + 3 * (typical + 1))"

_CATEGORY_WINDOW = "OVER (PARTITION BY category)"
_CENTERED_WINDOW = "OVER (PARTITION BY category ORDER BY order_date ROWS BETWEEN 24 PRECEDING AND 24 FOLLOWING)"


def category_demand_forecast(
    spark: SparkSession,
    source: str,
    start: date = defaults.LAST_MONTH_START,
    days: int = 31,
) -> DataFrame:
    """Return predicted and actual units per category for `days` days from `start`, training on all earlier orders."""
    shop = open_shop(spark, source)
    return forecast_demand(
        build_demand_history(shop.sales, shop.landed_promos, start, days), start
    ).reported()


def forecast_demand(history: DataFrame, start: date) -> BacktestResult:
    """Return the forecast and fitted factors, scored against the mean of the last `BASELINE_DAYS` as a baseline."""
    weekday_factors = _fit_weekday_factors(history)
    weekday_factor_expr = f"array({', '.join(f'{factor}D' for factor in weekday_factors)})[weekday(order_date)]"
    history = history.selectExpr("*", f"{weekday_factor_expr} * overlap AS rhythm")
    promo_response = _fit_promotion_response(history)
    in_baseline_period = in_date_range(
        "order_date", start - timedelta(BASELINE_DAYS), start
    )
    baseline = f"sum(IF({in_baseline_period}, actual_units, 0)) {_CATEGORY_WINDOW} / {BASELINE_DAYS}"
    forecast = materialize(
        _with_prediction(
            history.selectExpr(
                "*", f"rhythm * (1 + {promo_response}D * pressure) AS pull"
            )
        )
        .selectExpr(
            "category",
            "order_date",
            "predicted_units",
            "actual_units",
            f"{baseline} AS baseline",
        )
        .filter(f"order_date >= {literal(start)}"),
        "forecast",
    )
    errors = forecast.selectExpr(
        "sum(abs(predicted_units - actual_units)) AS model_error",
        "sum(abs(baseline - actual_units)) AS baseline_error",
    )
    scores = {
        **errors.first().asDict(),
        "weekday_factors": weekday_factors,
        "promotion_response": promo_response,
    }
    return BacktestResult(
        "Demand forecast",
        forecast.drop("baseline").orderBy("category", "order_date"),
        scores,
    )


def build_demand_history(
    sales: DataFrame, promos: DataFrame, start: date, days: int
) -> DataFrame:
    """Build one row per category and day, from the category's first sale to the end of the forecast horizon.

    Past days with no sales in any category are excluded, so an outlier date far in the past adds one day rather
    than centuries. `offset` indexes the remaining days relative to `start`. The model trains on `units` and its
    Huber weight, `trust`, both of which are null from `start` onwards.
    """
    last_date = start + timedelta(days - 1)
    daily_sales = materialize(
        sales.filter(f"order_date <= {literal(last_date)}")
        .groupBy("category", "item_key", "order_date")
        .agg(F.sum("quantity").alias("units"), count("*").alias("lines")),
        "item-days",
    )
    training_sales = daily_sales.filter(f"order_date < {literal(start)}")
    date_ranges = [
        *_find_contiguous_ranges(
            sorted(
                day
                for (day,) in training_sales.select("order_date").distinct().collect()
            )
        ),
        (start, last_date),
    ]
    weights = training_sales.filter("category IS NOT NULL").groupBy(
        "category", "item_key"
    )
    weights = weights.agg(
        F.sum("lines").alias("weight"), F.min("order_date").alias("first_day")
    )
    date_spine = (
        weights.groupBy("category")
        .agg(
            F.sum("weight").alias("category_weight"),
            F.min("first_day").alias("first_day"),
        )
        .selectExpr(
            "*",
            f"explode({_date_array_expr(date_ranges, 'first_day', literal(last_date))}) AS order_date",
        )
    )
    # Force a sort-merge join: Spark estimates the exploded days' size from the promotion files and would broadcast them.
    daily_discounts = lookup_join(
        _compute_daily_discounts(promos, date_ranges),
        weights.hint("merge"),
        ["item_key"],
        "inner",
    )
    scaled_residual = f"abs(units - typical) / ({HUBER_DEVIATIONS} * {_DEVIATION_EXPR})"
    return materialize(
        date_spine.unionByName(daily_sales, allowMissingColumns=True)
        .unionByName(daily_discounts, allowMissingColumns=True)
        .groupBy("category", "order_date")
        .agg(
            expr("coalesce(sum(units), 0) AS actual_units"),
            expr(
                "coalesce(sum(weight * discount), 0) / max(category_weight) AS pressure"
            ),
            expr(
                "1 + coalesce(sum(weight * (discounts - 1)), 0) / max(category_weight) AS overlap"
            ),
        )
        .filter("pressure IS NOT NULL")
        .selectExpr(
            "*",
            f"{days} - row_number() OVER (PARTITION BY category ORDER BY order_date DESC) AS offset",
        )
        .selectExpr("*", "IF(offset < 0, greatest(actual_units, 0), NULL) AS units")
        .selectExpr("*", f"percentile(units, 0.5) {_CENTERED_WINDOW} AS typical")
        .selectExpr(
            "*", f"IF(offset < 0, 1 / greatest({scaled_residual}, 1), NULL) AS trust"
        ),
        "demand",
    )


def _find_contiguous_ranges(days: Sequence[date]) -> list[tuple[date, date]]:
    """Collapse ascending dates into inclusive (first, last) ranges of consecutive days."""
    ordinals = {day.toordinal() for day in days}
    range_starts = (day for day in days if day.toordinal() - 1 not in ordinals)
    return list(
        zip(range_starts, (day for day in days if day.toordinal() + 1 not in ordinals))
    )


def _date_array_expr(
    date_ranges: Sequence[tuple[date, date]], min_date: str, max_date: str
) -> str:
    """Build an array of the dates in `date_ranges` between `min_date` and `max_date`, inclusive."""
    range_literals = ", ".join(
        f"array({literal(first)}, {literal(last)})" for first, last in date_ranges
    )
    clipped = f"transform(array({range_literals}), ends -> array(greatest(ends[0], {min_date}), least(ends[1], {max_date})))"
    return f"flatten(transform(filter({clipped}, ends -> ends[0] <= ends[1]), ends -> sequence(ends[0], ends[1])))"


def _compute_daily_discounts(
    promos: DataFrame, date_ranges: Sequence[tuple[date, date]]
) -> DataFrame:
    """Compute the maximum discount, as a fraction, and the distinct discount count per item and promotion day."""
    promo_dates = _date_array_expr(
        date_ranges,
        cast_to_date("promo_start_utc"),
        f"{cast_to_date('promo_end_utc')} - 1",
    )
    return (
        promos.selectExpr(
            "item_key",
            "discount_in_percentage AS percent",
            f"explode({promo_dates}) AS order_date",
        )
        .distinct()
        .groupBy("item_key", "order_date")
        .agg(
            expr("least(greatest(max(percent), 0), 100) / 100 AS discount"),
            count("*").alias("discounts"),
        )
    )


def _fit_weekday_factors(history: DataFrame) -> list[float]:
    """Fit weekday factors against a centred rolling mean, so they do not absorb trend or longer-term seasonality."""
    training_df = history.filter("offset < 0").selectExpr(
        "*", f"overlap * {_rolling_weighted_ratio('units', 'overlap')} AS usual"
    )

    def smoothed_sum_expr(column: str, weekday: int) -> str:
        return f"(coalesce(sum(trust * {column}) FILTER (WHERE weekday(order_date) = {weekday}), 0) + {WEEKDAY_PRIOR})"

    return list(
        training_df.selectExpr(
            *(
                f"{smoothed_sum_expr('units', weekday)} / {smoothed_sum_expr('usual', weekday)}"
                for weekday in range(7)
            )
        ).first()
    )


def _fit_promotion_response(history: DataFrame) -> float:
    training_df = history.filter("offset < 0").selectExpr(
        "*",
        f"rhythm * {_rolling_weighted_ratio('units', 'rhythm')} AS usual",
        f"pressure - {_rolling_weighted_ratio('pressure', '1')} AS extra",
    )
    slope = f"sum(trust * (units - usual) * extra) / (sum(trust * usual * extra * extra) + {RESPONSE_PRIOR})"
    return training_df.selectExpr(f"greatest({slope}, 0)").first()[0]


def _rolling_weighted_ratio(numerator: str, denominator: str) -> str:
    return f"sum(trust * {numerator}) {_CENTERED_WINDOW} / sum(trust * {denominator}) {_CENTERED_WINDOW}"


def _with_prediction(history: DataFrame) -> DataFrame:
    ewma_exprs = []
    for name, half_life in HALF_LIVES.items():
        weight = f"trust * pow(2, offset / {half_life})"
        weighted_units = f"sum({weight} * units) {_CATEGORY_WINDOW}"
        weighted_multiplier = f"sum({weight} * pull) {_CATEGORY_WINDOW}"
        ewma_exprs += [
            f"{weighted_units} AS {name}_units",
            f"{weighted_units} / {weighted_multiplier} AS {name}_level",
            f"sum({weight} * pull * offset) {_CATEGORY_WINDOW} / {weighted_multiplier} AS {name}_offset",
        ]
    # With only a few days of history, both averages have nearly the same lag and their difference is uninformative.
    lag_gap = f"greatest(quick_offset - slow_offset, {HALF_LIVES['quick']})"
    slope = f"(quick_level - slow_level) / {lag_gap} * quick_units / (quick_units + {TREND_UNITS})"
    level = f"slow_level + {slope} * ({TREND_DAMPING} * offset - slow_offset)"
    prediction_expr = f"greatest(({level}) * pull - {MEDIAN_GAP}, 0) AS predicted_units"
    return history.selectExpr("*", *ewma_exprs).selectExpr("*", prediction_expr)
