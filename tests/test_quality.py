from basketry.quality import baskets
from basketry.quality.rules import Rules, evaluate
from basketry.quality.suites import all_passed
from tests.expected import rows
from tests.shops import item_log, order, promo, write_shop

NOON = "2023-05-01 12:00:00"


def test_failures_are_counted_per_rule_type(spark):
    values = ["a", "a", "a", "it's", "x", "x", "y", None, None]
    datasets = {
        "child": spark.createDataFrame(zip(values), "key STRING"),
        "parent": spark.createDataFrame(zip(["a", "a", "unused", None]), "key STRING"),
    }
    rules = Rules(
        unique="key",
        relationships={"key": "parent"},
        accepted_values={"key": ["a", "it's", "y"]},
    )
    results_df = evaluate({"child": rules}, datasets.get)
    failures = dict(rows(results_df, "test_name", "failures"))
    assert failures == {
        "not_null": 2,
        "unique": 2,
        "relationships": 4,
        "accepted_values": 1,
    }
    assert not all_passed(results_df)


def test_valid_data_passes_with_one_row_per_check(spark):
    results_df = evaluate({"numbers": Rules(unique="id")}, lambda name: spark.range(5))
    assert rows(results_df) == [
        ("numbers", "id", "not_null", 0, True),
        ("numbers", "id", "unique", 0, True),
    ]
    assert all_passed(results_df)


def test_reconciliation_tolerance_includes_exactly_five_cents(spark, tmp_path):
    plain_orders = [
        order(f"plain {total}", NOON, [("a", 3)], total=total)
        for total in ("3.35", "3.36", None)
    ]
    promo_orders = [
        order(f"promo {total}", NOON, [("b", 3)], total=total)
        for total in ("2.92", "2.91")
    ]
    logs = [item_log(item, "2023-01-01 00:00:00", 1.1) for item in "ab"]
    source = write_shop(
        tmp_path,
        plain_orders + promo_orders,
        logs,
        [promo("b", "2023-05-01", "2023-05-02", "10")],
    )

    assert rows(baskets.basket_reconcile_plain(spark, source)) == [(3, 1)]
    differences = rows(
        baskets.basket_reconcile_promo(spark, source),
        "purchase_key",
        "value_difference",
    )
    assert differences == [("plain 3.36", -0.06), ("promo 2.91", 0.06)]
