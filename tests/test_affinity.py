"""Tests that co-purchase results are unchanged when many baskets exceed the wide-basket threshold."""

import pytest

from basketry.affinity import itemsets, network
from tests.expected import assert_results_equal, collect_result, rows
from tests.shops import item_log, order, write_shop


def test_ranks_are_unchanged_with_wide_baskets_and_broadcast_disabled(
    spark, unruly_shop, monkeypatch, settings
):
    baseline = collect_result(
        network.co_purchase_item_rank(spark, unruly_shop, steps=3)
    )
    monkeypatch.setattr(network, "LINKED_WIDTH", 3)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_results_equal(
        collect_result(network.co_purchase_item_rank(spark, unruly_shop, steps=3)),
        baseline,
    )


def test_finds_top_pair_when_neither_item_is_a_best_seller(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(itemsets, "LEADING_ITEMS", 3)
    baskets = (
        [[item] for item in "abcd"] * 9
        + [["a", "b"]] * 2
        + [["x", "x", "y"], ["x", "y"]]
    )
    orders = [
        order(f"o{n}", "2023-05-01 12:00:00", [(item, 1) for item in items])
        for n, items in enumerate(baskets)
    ]
    source = write_shop(
        tmp_path,
        orders,
        [item_log(item, "2023-01-01 00:00:00", 1) for item in "abcdxy"],
    )
    assert rows(itemsets.co_purchase_top20(spark, source, top=1)) == [
        ("x", "x", "Crisps", "y", "y", "Crisps", 3)
    ]
