"""Exact item co-occurrence counts that avoid expanding a large basket into pairs in a single task.

Narrow baskets (up to `WIDE` items) are exploded into pairs without a shuffle, which bounds the work
per order line. Wide baskets are mostly just probed for candidate pairs from other baskets. Their
remaining items are paired with a block join distributed across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from basketry.operators.joins import (
    lookup_join,
    size_aware_lookup_join,
    shuffle_partitions,
)
from basketry.sources.scratch import materialize

WIDE = 256


@dataclass(frozen=True)
class Baskets:
    """Materialized `rows`, each with a `basket` key and its sorted, distinct `items`.

    Any additional columns are grouping keys that split the baskets into independent groups.
    """

    rows: DataFrame
    count: int
    widest: int

    @classmethod
    def gather(cls, members: DataFrame) -> "Baskets":
        """Aggregate (basket, item) rows into baskets. Each is parsed from one order's text, so it fits in a row."""
        keys = [name for name in members.columns if name != "item"]
        rows = materialize(
            members.groupBy(*keys).agg(expr("sort_array(collect_set(item)) AS items")),
            "baskets",
        )
        return cls.measured(rows)

    @classmethod
    def measured(cls, rows: DataFrame) -> "Baskets":
        """Wrap materialized rows that already have `items`, computing the basket count and maximum size."""
        return cls(
            rows, *rows.selectExpr("count(*)", "coalesce(max(size(items)), 0)").first()
        )

    @property
    def group(self) -> list[str]:
        return [name for name in self.rows.columns if name not in ("basket", "items")]

    def members(self) -> DataFrame:
        return self.rows.selectExpr(
            "basket",
            *self.group,
            "size(items) AS width",
            "posexplode(items) AS (place, item)",
        )

    def item_counts(self) -> DataFrame:
        """Return each item with the number of `baskets` that contain it."""
        return (
            self.members()
            .groupBy(*self.group, "item")
            .agg(F.count("*").alias("baskets"))
        )

    def without_rare_items(self, at_least: int) -> "Baskets":
        """Drop items that appear in fewer than `at_least` baskets. For ungrouped baskets only."""
        frequent_items = materialize(
            self.item_counts().filter(f"baskets >= {at_least}").select("item"),
            "frequent-items",
        )
        members = self.members().select("basket", "item")
        return Baskets.gather(
            size_aware_lookup_join(
                members, frequent_items, "item", spread_by="basket", how="left_semi"
            )
        )


def frequent_pairs(baskets: Baskets, at_least: int) -> DataFrame:
    """Return item pairs a < b that occur in `at_least` or more baskets, with the basket count as `together`."""
    return frequent_among(pair_occurrences(baskets, at_least), at_least)


def frequent_among(occurrences: DataFrame, at_least: int) -> DataFrame:
    pair_cols = [name for name in occurrences.columns if name != "basket"]
    return (
        occurrences.groupBy(*pair_cols)
        .agg(F.count("*").alias("together"))
        .filter(f"together >= {at_least}")
    )


def pair_occurrences(baskets: Baskets, at_least: int) -> DataFrame:
    """Return (basket, a, b) rows for every pair a < b in `at_least` or more baskets. May include rarer pairs."""
    narrow_pairs = _narrow_basket_pairs(baskets)
    return (
        narrow_pairs
        if baskets.widest <= WIDE
        else narrow_pairs.unionByName(_wide_basket_pairs(baskets, at_least))
    )


def top_weighted_pairs(baskets: Baskets, top: int) -> DataFrame:
    """Return the `top` key pairs a < b by `together`, breaking ties by key. Items are (key, weight) structs.

    `together` sums the product of the two weights over all baskets. A pair that occurs in only one basket can
    qualify only if both items are among that basket's `top` + 1 highest weights, so a wide basket is probed
    for recurring pairs and otherwise generates pairs from those items only.
    """
    products = _narrow_basket_pairs(baskets).selectExpr(
        "a.key AS a", "b.key AS b", "a.weight * b.weight AS product"
    )
    if baskets.widest > WIDE:
        wide_baskets = baskets.rows.filter(f"size(items) > {WIDE}")
        keys_by_weight = "sort_array(transform(items, item -> struct(-item.weight AS lightness, item.key AS key))).key"
        top_items = wide_baskets.selectExpr(
            "basket", f"sort_array(slice({keys_by_weight}, 1, {top + 1})) AS items"
        )
        unweighted = replace(
            baskets, rows=baskets.rows.selectExpr("basket", "items.key AS items")
        )
        candidates = (
            _wide_basket_pairs(unweighted, 2)
            .unionByName(_explode_pairs(top_items))
            .distinct()
        )
        for side in ("a", "b"):
            weights = wide_baskets.selectExpr(
                "basket", f"inline(items) AS ({side}, weight_{side})"
            )
            candidates = candidates.join(weights.hint("merge"), ["basket", side])
        products = products.union(
            candidates.selectExpr("a", "b", "weight_a * weight_b")
        )
    totals = products.groupBy("a", "b").agg(F.sum("product").alias("together"))
    return totals.orderBy(desc("together"), "a", "b").limit(top)


def _wide_basket_pairs(baskets: Baskets, at_least: int) -> DataFrame:
    """Return the rows of `pair_occurrences` that come from wide baskets.

    Each item is pruned from its `at_least - 1` largest wide baskets. Two items that share `at_least`
    baskets still form a candidate pair in the smallest one, which is then looked up in the baskets they
    were pruned from. This is the prefix filter of Chaudhuri, Ganti and Kaushik (2006).
    """
    group_cols = baskets.group
    wide_members = baskets.members().filter(f"width > {WIDE}")
    if at_least == 1:
        return _block_join_pairs(wide_members, wide_members, group_cols).filter("a < b")

    pruned_members = materialize(
        _widest_baskets_per_item(wide_members, group_cols, at_least - 1),
        "widest-baskets",
    )
    prefix_members = wide_members.join(
        pruned_members, ["basket", *group_cols, "item"], "left_anti"
    )
    prefix_pairs = _block_join_pairs(prefix_members, prefix_members, group_cols).filter(
        "a < b"
    )
    candidates = (
        prefix_pairs.unionByName(_narrow_basket_pairs(baskets))
        .select(*group_cols, "a", "b")
        .distinct()
    )

    def recover_pairs(
        pruned_side: str, other_side: str, other_members: DataFrame
    ) -> DataFrame:
        pruned = pruned_members.selectExpr(
            "basket", *group_cols, f"item AS {pruned_side}"
        )
        others = other_members.selectExpr(
            "basket", *group_cols, f"item AS {other_side}"
        )
        return lookup_join(
            candidates, pruned, [*group_cols, pruned_side], "inner"
        ).join(others, others.columns, "left_semi")

    return prefix_pairs.unionByName(recover_pairs("a", "b", wide_members)).unionByName(
        recover_pairs("b", "a", prefix_members)
    )


def count_cooccurring_items(baskets: Baskets) -> DataFrame:
    """Count the distinct items that each item co-occurs with, as `partners`. Items with none are omitted.

    Items in the same set of wide baskets co-occur with the same items there, so those are enumerated
    once per basket-set signature (`kind`) rather than once per item.
    """
    pairs = _narrow_basket_pairs(baskets).select("a", "b").distinct()
    directed_pairs = pairs.selectExpr(
        "inline(array(struct(a AS item, b), struct(b AS item, a AS b)))"
    )
    if baskets.widest <= WIDE:
        return directed_pairs.groupBy("item").agg(F.count("*").alias("partners"))

    wide_members = baskets.members().filter(f"width > {WIDE}")
    signatures = materialize(_basket_set_signatures(wide_members), "kinds")
    signature_members = (
        lookup_join(wide_members, signatures, ["item"])
        .selectExpr("basket", "width", "kind AS item")
        .distinct()
    )
    signature_pairs = (
        _block_join_pairs(signature_members, wide_members, [])
        .selectExpr("a AS kind", "b")
        .distinct()
    )
    wide_counts = lookup_join(
        signatures,
        signature_pairs.groupBy("kind").agg(expr("count(*) - 1 AS partners")),
        ["kind"],
    )
    narrow_only_pairs = lookup_join(directed_pairs, signatures, ["item"]).join(
        signature_pairs, ["kind", "b"], "left_anti"
    )
    counts = wide_counts.select("item", "partners").union(
        narrow_only_pairs.selectExpr("item", "1")
    )
    return counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def _narrow_basket_pairs(baskets: Baskets) -> DataFrame:
    return _explode_pairs(baskets.rows.filter(f"size(items) BETWEEN 2 AND {WIDE}"))


def _explode_pairs(rows: DataFrame) -> DataFrame:
    exploded = rows.selectExpr("*", "posexplode(items) AS (place, a)")
    return exploded.selectExpr(
        "* EXCEPT (items, place)", "explode(slice(items, place + 2, size(items))) AS b"
    )


def _widest_baskets_per_item(
    members: DataFrame, group_cols: Sequence[str], count: int
) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join([*group_cols, 'item'])} ORDER BY width DESC, basket) AS rank"
    return members.selectExpr("*", rank_expr).filter(f"rank <= {count}")


def _basket_set_signatures(members: DataFrame) -> DataFrame:
    """Hash each item's set of baskets as `kind`. An item with too many baskets to collect gets a unique signature."""
    hash_input = (
        f"struct(sort_array(collect_list(basket)), IF(count(*) < {WIDE}, NULL, item))"
    )
    return (
        _widest_baskets_per_item(members, [], WIDE)
        .groupBy("item")
        .agg(expr(f"sha2(to_json({hash_input}), 256) AS kind"))
    )


def _block_join_pairs(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Pair every item `a` in `left` with every item `b` in `right` from the same basket."""
    join_keys = ["basket", *group_cols, "tile"]
    left_blocks = left.selectExpr(
        "basket",
        *group_cols,
        "item AS a",
        f"explode(sequence(0, (width - 1) DIV {WIDE})) AS tile",
    )
    right_blocks = right.selectExpr(
        "basket", *group_cols, "item AS b", f"place DIV {WIDE} AS tile"
    )
    # This join fans small inputs out into large outputs, so AQE must not coalesce the partitions.
    num_partitions = shuffle_partitions(left.sparkSession)
    return (
        left_blocks.repartition(num_partitions, *join_keys)
        .join(
            right_blocks.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .drop("tile")
    )
