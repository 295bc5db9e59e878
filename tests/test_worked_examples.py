"""Test reports on a synthetic shop dataset small enough to verify by hand.

Item `a` (Crisps) costs 2 until 10 February, when its price becomes 4 and its category Snacks. From 6 to 12 March
it is 25% off, and on the 8th a second promotion offers 10%. Item `b` (Dips) always costs 1, and `c` has no price.

order  day     customer  lines      paid  landed
o1     30 Jan  ann       8 a, 1 b   17    30 Jan
o2     14 Feb  ann       2 a, 1 c   8     9 Mar
o3     8 Mar   bo        4 a, 3 b   15    8 Mar
o4     9 Mar   ann       1 b        1     9 Mar
"""

from datetime import date, datetime

import numpy as np
import pytest

from basketry.affinity.network import co_purchase_item_rank
from basketry.learning.elasticity import category_price_elasticity
from basketry.plans.drift import category_mart_drift
from basketry.plans.upserts import dim_item_upsert, dim_promo_upsert
from basketry.plans.warehouse import Warehouse
from basketry.quality import profiles
from basketry.reports import (
    catalog,
    categories,
    customers,
    orders,
    products,
    promotions,
)
from basketry.reports.periods import Period, period_business_report, period_items
from tests.expected import rows
from tests.shops import item_log, order, promo, write_shop

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


def noon(month: int, day: int) -> datetime:
    return datetime(2023, month, day, 12)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        orders=[
            order("o1", noon(1, 30), [("a", 8), ("b", 1)], "ann", "17", noon(1, 30)),
            order("o2", noon(2, 14), [("a", 2), ("c", 1)], "ann", "8", noon(3, 9)),
            order(
                "o3",
                noon(3, 8),
                [("a", 4), ("b", 3)],
                "bo",
                "15",
                noon(3, 8),
                delivery_distance_line_meters=3000,
            ),
            order("o4", noon(3, 9), [("b", 1)], "ann", "1", noon(3, 9)),
        ],
        logs=[
            item_log("a", noon(1, 2), 2, landed=noon(1, 2)),
            item_log("a", noon(1, 20), 0, landed=noon(1, 20)),
            item_log("a", noon(2, 10), 4, "Snacks", landed=noon(2, 10)),
            item_log("b", noon(1, 2), 1, "Dips", landed=noon(1, 2)),
        ],
        promos=[
            promo("a", "2023-03-06", "2023-03-13", "25", landed=noon(1, 2)),
            promo("a", "2023-03-08", "2023-03-09", "10", landed=noon(3, 1)),
        ],
    )


def test_uplift_compares_daily_units_with_prior_four_weeks(spark, shop):
    actual = rows(promotions.promo_uplift(spark, shop))
    assert [row[3:] for row in actual] == [
        (4, 2, (4 / 7) / (2 / 28), False),
        (4, 2, 4 / (2 / 28), True),
    ]


def test_net_revenue_uses_max_discount_and_point_in_time_category(spark, shop):
    assert rows(categories.net_revenue_as_sold(spark, shop)) == [
        (JANUARY, "Crisps", 8, 16, 0, 16),
        (JANUARY, "Dips", 1, 1, 0, 1),
        (FEBRUARY, "Snacks", 2, 8, 0, 8),
        (MARCH, "Dips", 4, 4, 0, 4),
        (MARCH, "Snacks", 4, 16, 4, 12),
    ]


def test_sales_by_period_counts_lines_per_discount_and_distinct_customers(spark, shop):
    actual = {row[:3]: row[3:] for row in rows(categories.sales_by_period(spark, shop))}
    assert actual["week", date(2023, 3, 6), "Dips"] == (4, 4, 2, 2)
    assert actual["quarter", JANUARY, "Snacks"] == (
        16 + 8 + 2 * 16,
        8 + 2 + 2 * 4,
        3,
        2,
    )
    assert len(actual) == 6 + 5 + 5 + 2 + 2


def test_item_portfolio_counts_line_with_two_discounts_once(spark, shop):
    actual = rows(
        products.item_portfolio(spark, shop),
        "item_key",
        "total_revenue",
        "promoted_share",
        "role",
    )
    assert actual == [("a", 40, round(4 / 14, 3), "steady"), ("b", 5, 0, "niche")]


def test_basket_lines_are_enriched_with_price_and_discount(spark, shop):
    actual = rows(
        products.basket_line_offers(spark, shop)
        .filter("item_key != 'b'")
        .drop("time_order_received_utc")
    )
    assert actual == [
        ("o1", "a", 8, 2, False, None),
        ("o2", "a", 2, 4, False, None),
        ("o2", "c", 1, None, False, None),
        ("o3", "a", 4, 4, True, 25),
    ]


def test_cohort_retention(spark, shop):
    expected = [(JANUARY, 0), (JANUARY, 1), (JANUARY, 2), (MARCH, 0)]
    assert rows(customers.cohort_retention(spark, shop)) == [
        (*cohort_period, 1, 1, 1, 1) for cohort_period in expected
    ]


def test_zero_price_is_excluded_from_price_changes_and_snapshots(spark, shop):
    assert rows(catalog.price_change_events(spark, shop)) == [
        ("a", noon(2, 10), 2, 4, noon(1, 2), 1)
    ]
    snapshots_df = catalog.catalog_monthly_snapshots(spark, shop, months=3).filter(
        "item_key = 'a'"
    )
    assert rows(snapshots_df) == [
        (FEBRUARY, "a", "Crisps", "a", 2, False, None),
        (MARCH, "a", "Snacks", "a", 4, False, None),
    ]


def test_elasticity_is_log_log_slope_of_units_on_paid_price(spark, shop):
    slope, _ = np.polyfit(np.log([2, 4, 3]), np.log([8, 2, 4]), 1)
    assert rows(category_price_elasticity(spark, shop)) == [
        ("Dips", 2, None),
        ("Snacks", 3, pytest.approx(slope)),
    ]


def test_late_arriving_order_appears_in_all_load_audits(spark, shop):
    assert rows(profiles.watermark_loss_audit(spark, shop))[-1] == (
        date(2023, 3, 9),
        noon(3, 8),
        2,
        1,
        8,
    )
    health = rows(profiles.landing_health_daily(spark, shop))
    assert health[-1] == ("purchase_logs_raw", date(2023, 3, 9), 2, 0, 1, noon(3, 9))
    drift = rows(category_mart_drift(spark, shop, first_load=datetime(2023, 3, 9)))
    assert drift == [
        (JANUARY, 17, 17, 0, 0),
        (FEBRUARY, 0, 8, 8, 1),
        (MARCH, 36, 36, 0, 0),
    ]


def test_upserts_update_price_and_insert_new_promotion(spark, shop):
    items_df = dim_item_upsert(spark, shop, first_load=noon(2, 1))
    assert rows(items_df, "item_key", "category", "current_price_including_vat") == [
        ("a", "Snacks", 4),
        ("b", "Dips", 1),
    ]
    promos_df = dim_promo_upsert(spark, shop, first_load=noon(2, 1))
    assert rows(promos_df, "discount_in_percentage", "promo_length_days") == [
        (10, 1),
        (25, 7),
    ]


def test_pagerank_single_iteration(spark, tmp_path):
    baskets = [
        order(f"o{n}", noon(5, 1), [(item, 1) for item in items])
        for n, items in enumerate(["ab", "ab", "ac"])
    ]
    source = write_shop(
        tmp_path, baskets, [item_log(item, noon(1, 1), 1) for item in "abc"]
    )
    incoming_rank = {"a": 2 / 3, "b": 2 / 9, "c": 1 / 9}
    scores = dict(
        rows(co_purchase_item_rank(spark, source, steps=1), "item_key", "score")
    )
    assert scores == pytest.approx(
        {item: 0.05 + 0.85 * rank for item, rank in incoming_rank.items()}
    )


def test_period_report_handles_overlapping_and_empty_periods_and_writes_items(
    spark, shop, tmp_path
):
    periods = [
        Period("since March", MARCH),
        Period("ann's", end=date(2023, 3, 8)),
        Period("none", MARCH, MARCH),
    ]
    report_df = period_business_report(
        spark, shop, [*periods, Period("all")], target=str(tmp_path)
    )
    assert list(map(tuple, report_df.collect())) == [
        ("since March", 1, 2, 2000, 3000, 16, 6, 2, 12, 2.5, 8),
        ("ann's", 2, 2, 1000, 1000, 25, 6, 2, 11, 7 / 3, 0),
        ("none", 3, 0, None, None, None, None, 0, 0, None, 0),
        ("all", 4, 4, 1500, 3000, 41, 12, 2, 23, 17 / 7, 8),
    ]
    items_table = period_items(Warehouse(spark, str(tmp_path)))
    items_df = items_table.read().select(
        "period", "item_name_en", "avg_price", "units_sold"
    )
    assert list(map(tuple, items_df.collect()))[2:4] == [
        ("ann's", "a", 3, 10),
        ("ann's", "b", 1, 1),
    ]


def test_daily_reports_filter_by_date_range_and_sort_chronologically(spark, shop):
    def collect_dates(report_fn) -> list:
        return [
            str(row[0])
            for row in report_fn(
                spark, shop, date(2023, 2, 14), date(2023, 3, 9)
            ).collect()
        ]

    assert (
        collect_dates(orders.delivery_reach_daily)
        == collect_dates(orders.courier_cost_daily)
        == ["2023-02-14", "2023-03-08"]
    )
    assert collect_dates(products.item_price_units_daily) == [
        "2023-02-14",
        "2023-03-08",
        "2023-03-08",
    ]
    assert collect_dates(promotions.promo_units_daily) == ["2023-03-08"]
    assert collect_dates(orders.revenue_monthly) == ["2023-02", "2023-03"]
    assert promotions.promo_units_daily(spark, shop, end=date(2023, 3, 8)).isEmpty()
