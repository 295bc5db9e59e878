"""Tests for data modelling rules, using small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from basketry.models.shop import Shop
from basketry.reports import categories, products
from basketry.sources.raw import Landing
from tests.expected import rows
from tests.shops import item_log, order, promo, write_shop


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2023, month, day_of_month)


@pytest.fixture
def shop(spark, tmp_path):
    return lambda **tables: Shop(Landing(spark, write_shop(tmp_path, **tables)))


def test_last_positive_price_is_forward_filled_and_unpriced_lines_are_dropped(shop):
    prices = [(2, 1.5), (2, 2.5), (2, None), (3, 0), (4, -1), (5, None), (6, 3)]
    fact_df = shop(
        orders=[
            order(f"o{n}", day(n), [("a", 1), ("unlisted", 1)]) for n in range(1, 7)
        ],
        logs=[item_log("a", day(n), price) for n, price in prices],
    ).fct_purchases_items
    assert rows(fact_df, "purchase_item_key", "item_price_at_purchase") == [
        *((f"o{n}_a", 2.5) for n in range(2, 6)),
        ("o6_a", 3.0),
    ]


def test_versions_with_same_timestamp_get_empty_intervals_except_one(shop):
    logs = [
        item_log("a", day(n), price)
        for n, price in [(1, 2.5), (1, None), (1, None), (2, 0), (3, -30)]
    ]
    assert rows(
        shop(logs=logs).dim_item_history,
        "item_history_key",
        "price_type",
        "valid_to_utc",
    ) == [
        ("a_20230101000000_2.5", "positive", day(2)),
        ("a_20230101000000_missing", "missing", day(1)),
        ("a_20230102000000_0", "zero", day(3)),
        ("a_20230103000000_-30", "negative", None),
    ]


def test_promo_start_is_inclusive_and_end_is_exclusive(shop):
    times = [
        "2023-01-01 23:59:59.999999",
        "2023-01-02 00:00:00",
        "2023-01-03 23:59:59.999999",
        "2023-01-04 00:00:00",
    ]
    fact_df = shop(
        orders=[order(ts, ts, [("unpriced", 1)]) for ts in times],
        promos=[promo("unpriced", "2023-01-02", "2023-01-04", discount=None)],
    ).fct_purchases
    assert rows(fact_df, "purchase_key", "is_promo_order") == list(
        zip(times, [False, True, True, False])
    )


def test_line_item_has_one_row_per_distinct_discount(shop):
    discounts = [
        ("2023-01-01", "10"),
        ("2023-01-02", "10"),
        ("2023-01-03", "20"),
        ("2023-01-04", "ten"),
    ]
    fact_df = shop(
        orders=[order("o", day(5), [("a", 2)])],
        logs=[item_log("a", day(1), 4)],
        promos=[
            promo("a", start, "2023-02-01", discount) for start, discount in discounts
        ],
    ).fct_purchases_items
    assert rows(fact_df, "discount_in_percentage", "item_price_at_purchase") == [
        (None, 4.0),
        (10, 4.0),
        (20, 4.0),
    ]


def test_order_fact_retains_orders_without_lines_or_customer(shop):
    orders = [
        order("first", day(1), [("b", 1), ("a", 2), ("b", -1)]),
        order("second", day(2), "[]"),
        *[order("stored twice", day(2), None, customer="bo")] * 2,
        order("walk-in", day(2), "[{", customer=None),
    ]
    columns = (
        "purchase_key",
        "is_returning_customer",
        "total_items_in_basket",
        "items_in_basket",
    )
    assert rows(shop(orders=orders).fct_purchases, *columns) == [
        ("first", True, 2, "a,b"),
        ("second", True, None, None),
        ("stored twice", False, None, None),
        ("walk-in", None, None, None),
    ]


def test_category_mart_uses_order_level_promo_flag_list_price_and_latest_category(shop):
    mart_df = shop(
        orders=[
            order("promo", day(5), [("a", 1), ("a", 1), ("unpriced", 1)]),
            order("plain", day(5), [("a", 1)]),
        ],
        logs=[item_log("a", day(1), 2, "Crisps"), item_log("a", day(9), 9, "Dips")],
        promos=[promo("unpriced", "2023-01-01", "2023-02-01")],
    ).rep_category_performance
    assert rows(mart_df) == [
        ("Dips_20230105", date(2023, 1, 5), "Dips", 6.0, 3, 2, 1, 2, 1, 2.0, 0.667, 0.5)
    ]


def test_months_without_sales_are_skipped_not_zero_filled(spark, tmp_path):
    orders = [
        order(f"o{month}", day(5, month), [("a", units)])
        for month, units in [(1, 10), (4, 20), (9, 45)]
    ]
    source = write_shop(tmp_path, orders, [item_log("a", day(1), 1)])
    assert rows(categories.category_momentum(spark, source)) == [("Crisps", 17.5)]
    assert rows(categories.category_half_year_growth(spark, source)) == [
        ("Crisps", 15.0, 45.0, 30.0, 2.0)
    ]


def test_top_n_breaks_ties_by_name(spark, tmp_path):
    orders = [order("o", day(2), [("c", 1), ("b", 1), ("z", 2)])]
    source = write_shop(tmp_path, orders, [item_log(item, day(1), 1) for item in "bcz"])
    assert [
        row.item_name_en
        for row in products.star_products(spark, source, top=2).collect()
    ] == ["z", "b"]
