"""Frequent pair and itemset mining over order baskets."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from basketry.functions.text import to_sql_literals
from basketry.operators.joins import size_aware_lookup_join
from basketry.operators.pairs import (
    Baskets,
    frequent_among,
    frequent_pairs,
    top_weighted_pairs,
    pair_occurrences,
)
from basketry.plans.warehouse import open_shop
from basketry.sources.scratch import materialize

# Number of top items whose pair counts set the lower bound for pruning other pairs.
LEADING_ITEMS = 64


def build_order_baskets(priced_lines: DataFrame) -> Baskets:
    """Build a basket of distinct items per order, ignoring quantities and duplicate lines."""
    return Baskets.gather(
        priced_lines.selectExpr("purchase_key AS basket", "item_key AS item")
    )


def count_frequent_pairs(baskets: Baskets, at_least: int) -> DataFrame:
    """Return the frequent pairs (a, b, together) with each item's total basket count."""
    pairs = frequent_pairs(baskets, at_least)
    item_counts = materialize(baskets.item_counts(), "item-counts")
    for side, other_side in ("ab", "ba"):
        pairs = size_aware_lookup_join(
            pairs, item_counts.toDF(side, f"orders_{side}"), side, spread_by=other_side
        )
    return pairs


def co_purchase_affinity(
    spark: SparkSession, source: str, min_orders: int = 5
) -> DataFrame:
    """Compute support, confidence and lift for item pairs that occur in at least `min_orders` orders."""
    baskets = build_order_baskets(open_shop(spark, source).priced_lines)
    return count_frequent_pairs(baskets, min_orders).selectExpr(
        "a AS item_a_key",
        "b AS item_b_key",
        "together AS orders_together",
        "orders_a",
        "orders_b",
        f"together / {baskets.count} AS support",
        "together / orders_a AS confidence_a_to_b",
        "together / orders_b AS confidence_b_to_a",
        f"together * {baskets.count}D / (CAST(orders_a AS DOUBLE) * orders_b) AS lift",
    )


def frequent_itemsets(
    spark: SparkSession, source: str, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find all itemsets of two to `max_size` items that occur in at least `min_orders` orders.

    Infrequent items are pruned first. An itemset is represented as a prefix plus a pair. For the next size, each
    basket is projected onto the extended prefixes, keeping only the items that formed a frequent itemset with each.
    """
    lines = open_shop(spark, source).with_anonymous_orders().priced_lines
    baskets = build_order_baskets(lines).without_rare_items(min_orders)
    baskets = replace(
        baskets,
        rows=baskets.rows.selectExpr("*", "CAST(array() AS ARRAY<STRING>) AS prefix"),
    )
    itemset_dfs = []
    itemset_expr = "concat(prefix, array(a, b)) AS itemset"
    for size in range(2, max_size + 1):
        occurrences = pair_occurrences(baskets, min_orders)
        itemset_dfs.append(
            materialize(frequent_among(occurrences, min_orders), "itemsets")
        )
        if size < max_size:
            candidates = occurrences.selectExpr("*", itemset_expr)
            frequent = itemset_dfs[-1].selectExpr(itemset_expr)
            matched = size_aware_lookup_join(
                candidates, frequent, "itemset", spread_by="basket", how="left_semi"
            )
            baskets = Baskets.gather(
                matched.selectExpr(
                    "basket", "array_append(prefix, a) AS prefix", "b AS item"
                )
            )
    return reduce(DataFrame.union, itemset_dfs).selectExpr(
        "concat_ws(',', prefix, a, b) AS item_keys",
        "size(prefix) + 2L AS set_size",
        "together AS orders",
    )


def co_purchase_top20(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """Return the item pairs whose sales rows co-occur most often within an order, with names and categories.

    Each item's rows give an upper bound on its pair counts. The items with the highest bounds are paired without
    shuffling the baskets to get a lower bound for the top pairs. Only items that can reach it are then paired.
    """
    sales = (
        open_shop(spark, source)
        .sales.groupBy("purchase_key", "item_key", "item_name_en", "category")
        .count()
    )
    item_expr = "struct(item_key AS key, count AS weight, item_name_en AS name, category) AS item"
    baskets = Baskets.gather(sales.selectExpr("purchase_key AS basket", item_expr))
    basket_items = baskets.rows.selectExpr(
        "*", "array_max(items.weight) AS heaviest"
    ).selectExpr("*", "inline(items)")
    upper_bounds = basket_items.groupBy("key", "name", "category").agg(
        expr("sum(weight * heaviest) AS ceiling")
    )
    items = materialize(upper_bounds, "items")

    seed_keys = to_sql_literals(
        key
        for (key,) in items.orderBy(desc("ceiling"), "key")
        .select("key")
        .head(LEADING_ITEMS)
    )
    seed_baskets = baskets.rows.selectExpr(
        "basket", f"filter(items, item -> item.key IN ({seed_keys or 'NULL'})) AS items"
    )
    seed_pairs = top_weighted_pairs(
        Baskets(seed_baskets, baskets.count, LEADING_ITEMS), top
    )
    (lower_bound,) = seed_pairs.selectExpr(
        f"IF(count(*) = {top}, min(together), 1)"
    ).first()
    candidates = size_aware_lookup_join(
        basket_items,
        items.filter(f"ceiling >= {lower_bound}").select("key"),
        "key",
        "basket",
        "left_semi",
    )
    pairs = top_weighted_pairs(
        Baskets.gather(candidates.selectExpr("basket", "struct(key, weight) AS item")),
        top,
    )

    pairs = pairs.toDF("item_a_key", "item_b_key", "times_bought_together")
    item_columns = {
        side: [f"item_{side}_key", f"item_{side}_name", f"item_{side}_category"]
        for side in ("a", "b")
    }
    for side, columns in item_columns.items():
        pairs = (
            items.drop("ceiling")
            .toDF(*columns)
            .join(broadcast(pairs), f"item_{side}_key")
        )
    enriched_pairs = pairs.select(
        *item_columns["a"], *item_columns["b"], "times_bought_together"
    )
    return enriched_pairs.orderBy(
        desc("times_bought_together"), "item_a_key", "item_b_key"
    ).limit(top)
