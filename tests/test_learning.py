"""Tests for ML models: holdout accuracy, data leakage and robustness to edge-case data."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketry.learning.forecast import (
    category_demand_forecast,
    build_demand_history,
    forecast_demand,
)
from basketry.learning.promo_effect import branch_promo_effect, promo_causal_effect
from basketry.learning.recommendations import item_recommendations
from basketry.learning.retention import customer_return_prediction
from basketry.learning.segments import customer_segments
from basketry.reports.promotions import promo_lift_by_strength
from tests.expected import reference_rows, rows
from tests.shops import COLUMNS, item_log, order, promo, write_shop

OCTOBER = datetime(2023, 10, 1)
DECEMBER = date(2023, 12, 1)
NEW_YEAR = datetime(2024, 1, 1)
MODELS = (
    category_demand_forecast,
    promo_causal_effect,
    item_recommendations,
    customer_return_prediction,
    customer_segments,
)


def without_orders_since(source: str, cutoff: date, folder) -> str:
    orders, *others = (
        pq.read_table(f"{source}/{table}.parquet").to_pylist() for table in COLUMNS
    )
    return write_shop(
        folder,
        [row for row in orders if (row["time_order_received_utc"] or "") < str(cutoff)],
        *others,
    )


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    y_score = np.array(scores)
    is_positive = np.array(labels)
    return float(
        np.mean(np.sign(y_score[is_positive][:, None] - y_score[~is_positive]) + 1) / 2
    )


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_shop, model):
    assert model(spark, empty_shop).isEmpty()


def test_forecast_has_no_future_data_leakage(spark, unruly_shop, tmp_path):
    sources = (unruly_shop, without_orders_since(unruly_shop, DECEMBER, tmp_path))
    full, truncated = (
        [row[2] for row in rows(category_demand_forecast(spark, source))]
        for source in sources
    )
    assert full == pytest.approx(truncated)
    assert full and all(0 <= units < math.inf for units in full)


def test_forecast_uses_early_history_and_is_robust_to_outliers(spark):
    promos = spark.createDataFrame(
        [],
        "item_key STRING, promo_start_utc TIMESTAMP_NTZ, promo_end_utc TIMESTAMP_NTZ, discount_in_percentage LONG",
    )

    def fit_forecast(daily_units: dict) -> tuple[list, list]:
        sales = spark.createDataFrame(
            daily_units.items(), "order_date DATE, quantity LONG"
        )
        history = build_demand_history(
            sales.selectExpr("*", "'Dips' AS category", "'a' AS item_key"),
            promos,
            DECEMBER,
            7,
        )
        backtest = forecast_demand(history, DECEMBER)
        return backtest.scores["weekday_factors"], [
            units for (units,) in rows(backtest.predictions, "predicted_units")
        ]

    baseline = {DECEMBER - timedelta(n): 100 for n in range(1, 335)}
    monday_peaks = {
        day: 160 for day in baseline if day.month < 5 and day.weekday() == 0
    }
    monday_factor, *other_factors = fit_forecast(baseline | monday_peaks)[0]
    assert monday_factor > 1.15 * max(other_factors)
    outliers = {date(1500, 1, 1): 1, DECEMBER - timedelta(2): 999_999_999}
    assert fit_forecast(baseline | outliers)[1] == pytest.approx([100] * 7, abs=7)


def purchases_around_october(source: str) -> tuple[dict, dict]:
    before, after = defaultdict(set), defaultdict(set)
    for line in reference_rows("priced_lines", source):
        if line["customer_key"] is not None:
            (before if line["time_order_received_utc"] < OCTOBER else after)[
                line["customer_key"]
            ].add(line["item_key"])
    return before, after


def assert_full_lists_of_unowned_items(recs: list[tuple], purchased: dict) -> None:
    catalog = set().union(*purchased.values())
    lengths = {
        customer: min(5, len(catalog - items)) for customer, items in purchased.items()
    }
    assert [rec[:2] for rec in recs] == sorted(
        (c, rank + 1) for c, n in lengths.items() for rank in range(n)
    )
    assert len({(customer, item) for customer, _, item in recs}) == len(recs)
    assert all(
        item in catalog and item not in purchased[customer]
        for customer, _, item in recs
    )


def test_sixth_nearest_item_neighbor_can_be_recommended(spark, tmp_path):
    neighbors = [f"companion {n}" for n in range(1, 7)]
    baskets = [
        ["hub", item] for n, item in enumerate(neighbors) for _ in range(12 - n)
    ] + [["best seller"]] * 20
    baskets += [[f"other {n % 40}"] for n in range(600)]
    purchases = [(f"c{n}", items) for n, items in enumerate(baskets)] + [
        ("fan", ["hub", *neighbors[:5]])
    ] * 9
    ts = "2023-05-01 12:00:00"
    orders = [
        order(f"o{n}", ts, [(item, 1) for item in items], user)
        for n, (user, items) in enumerate(purchases)
    ]
    logs = [item_log(item, "2023-01-01 00:00:00", 1) for item in set().union(*baskets)]
    assert ("fan", 1, "companion 6") in rows(
        item_recommendations(spark, write_shop(tmp_path, orders, logs))
    )


def test_return_prediction_logs_fallback_without_training_data(spark, tmp_path, caplog):
    source = write_shop(tmp_path, [order("only", "2023-09-01 12:00:00")])
    assert rows(customer_return_prediction(spark, source), "customer_key") == [("ann",)]
    assert "a fixed rule is used" in caplog.text


def test_return_prediction_has_no_label_leakage(spark, unruly_shop, tmp_path):
    sources = (unruly_shop, without_orders_since(unruly_shop, OCTOBER, tmp_path))
    full, truncated = (
        [row[1] for row in rows(customer_return_prediction(spark, source))]
        for source in sources
    )
    assert full == pytest.approx(truncated, abs=1e-4)
    assert full and all(0 <= probability <= 1 for probability in full)


def test_identical_customers_share_one_segment(spark, tmp_path):
    source = write_shop(
        tmp_path, [order(name, OCTOBER, customer=name) for name in "abc"]
    )
    assert rows(customer_segments(spark, source), "segment") == [(0,)] * 3


def test_promo_effect_estimates_match_simulated_effects(spark, tmp_path):
    # Synthetic demand: each promotion doubles its item's sales for two weeks. "grows" has no side effects;
    # in "borrows" the item then has no sales for two weeks; in "steals" its two competitors' sales are halved.
    rng = random.Random(0)
    first_day = date(2023, 1, 1)
    items = [
        (category, n) for category in ("grows", "borrows", "steals") for n in range(3)
    ]
    windows = [(i % 3, 20 + 35 * i) for i in range(9)]

    def get_purchase_prob(category: str, n: int, day: int) -> float:
        for promoted, start in windows:
            if start <= day < start + 14:
                return 0.4 if promoted == n else 0.1 if category == "steals" else 0.2
            if (
                start + 14 <= day < start + 28
                and promoted == n
                and category == "borrows"
            ):
                return 0
        return 0.2

    def draw_basket(day: int) -> list:
        return [
            (f"{category}{n}", 1)
            for category, n in items
            if rng.random() < get_purchase_prob(category, n, day)
        ]

    source = write_shop(
        tmp_path,
        [
            order(f"{d}-{n}", f"{first_day + timedelta(d)} 12:00:00", draw_basket(d))
            for d in range(365)
            for n in range(80)
        ],
        [
            item_log(f"{category}{n}", "2022-12-01 00:00:00", 1, category)
            for category, n in items
        ],
        [
            promo(
                f"{category}{n}",
                first_day + timedelta(start),
                first_day + timedelta(start + 14),
            )
            for category, n in items
            for promoted, start in windows
            if promoted == n
        ],
    )
    effects = {
        row.category: row for row in promo_causal_effect(spark, source).collect()
    }

    lift = 0.2 * 80 * 14 * len(windows)
    shop_total = effects.pop(None)
    assert shop_total.net_effect == pytest.approx(
        lift, abs=2 * shop_total.standard_error
    )
    expected = {
        "grows": (lift, 0, 0),
        "borrows": (lift, -lift, 0),
        "steals": (lift, 0, -lift),
    }
    for category, row in effects.items():
        assert (row.own_lift, row.later_effect, row.rival_effect) == pytest.approx(
            expected[category], abs=0.15 * lift
        )
    verdicts = {category: row.verdict for category, row in effects.items()}
    assert verdicts == {
        "grows": "new_demand",
        "borrows": "shifted_demand",
        "steals": "shifted_demand",
    }


def write_long_tail_shop(folder, seed: int, lift_fn=lambda rank: 1) -> str:
    """Write synthetic demand for 2,400 items with popularity 1 / rank, each with two random two-week promotions."""
    rng = np.random.default_rng(seed)
    first_day = date(2023, 1, 1)
    ranks = np.arange(1, 2401)
    starts = rng.integers(0, 351, (len(ranks), 2))
    orders = []
    for day in range(365):
        is_promoted = ((starts <= day) & (day < starts + 14)).any(axis=1)
        units = rng.poisson(60 / ranks * np.where(is_promoted, lift_fn(ranks), 1))
        baskets = np.array_split(rng.permutation(np.repeat(ranks, units)), 50)
        ts = f"{first_day + timedelta(day)} 12:00:00"
        orders += [
            order(f"{day}-{n}", ts, [(f"i{rank}", 1) for rank in items])
            for n, items in enumerate(baskets)
        ]
    logs = [
        item_log(
            f"i{n}",
            "2022-12-01 00:00:00",
            1,
            f"c{n % 12}",
            brand_name=f"b{n // 12 % 40}",
        )
        for n in ranks
    ]
    windows = [
        (rank, first_day + timedelta(start))
        for rank, days in zip(ranks, starts.tolist())
        for start in days
    ]
    return write_shop(
        folder,
        orders,
        logs,
        [promo(f"i{rank}", day, day + timedelta(14)) for rank, day in windows],
    )


@pytest.mark.parametrize("seed", range(3))
def test_zero_effect_promos_show_no_significant_lift(spark, tmp_path, seed):
    source = write_long_tail_shop(tmp_path, seed)
    quintiles = rows(
        promo_lift_by_strength(spark, source), "strength", "lift", "promo_units"
    )
    assert [strength for strength, _, _ in quintiles] == [1, 2, 3, 4, 5]
    assert all(abs(lift - 1) < 3.3 / math.sqrt(units) for _, lift, units in quintiles)

    effects = promo_causal_effect(spark, source).collect()
    assert len(effects) == 13 and {row.verdict for row in effects} == {"unclear"}
    assert all(abs(row.net_effect) < 3 * row.standard_error for row in effects)
    assert np.std([row.net_effect / row.standard_error for row in effects]) > 0.4


def test_detects_lift_limited_to_long_tail_items(spark, tmp_path):
    source = write_long_tail_shop(tmp_path, 0, lambda rank: np.where(rank > 600, 2, 1))
    lifts = dict(rows(promo_lift_by_strength(spark, source), "strength", "lift"))
    assert (lifts[1], lifts[5]) == pytest.approx((2, 1), rel=0.08)


def test_branch_has_larger_post_promo_dip_than_main_shop(spark, medium_shop):
    jobs = (promo_causal_effect, branch_promo_effect)
    main, branch = (
        job(spark, medium_shop).filter("scope = 'shop'").first() for job in jobs
    )
    assert main.own_lift > 0 and branch.own_lift > 0
    assert branch.later_effect / branch.own_lift < min(
        0, main.later_effect / main.own_lift
    )
