"""Item-to-item recommendations.

Each order of an item adds votes for the items co-purchased with it more often than by chance, and every
candidate gets a small popularity prior. The work per customer scales with the number of items they have
bought, not with the catalog size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketry import defaults
from basketry.functions.times import literal
from basketry.learning.backtest import BacktestResult
from basketry.models.facts import ORDER_TIME
from basketry.operators.joins import (
    lookup_join,
    size_aware_lookup_join,
    shuffle_partitions,
)
from basketry.operators.pairs import Baskets, frequent_pairs
from basketry.operators.sequences import with_global_row_number
from basketry.plans.warehouse import open_shop
from basketry.session import run_concurrently
from basketry.sources.scratch import materialize

# Thresholds for an association rule A -> B: the minimum number of orders containing both items,
# and the minimum strength, P(B | A) - P(B).
MIN_SHARED_ORDERS = 3
MIN_STRENGTH = 0.01

# Added to an item's order count, so that a few chance co-occurrences do not produce a strong rule.
SHRINKAGE_ORDERS = 10

# Weight of the popularity prior, in orders of an average customer.
POPULARITY_ORDERS = 15

# Votes for a rule of strength 1. Integer votes make sums independent of aggregation order.
_VOTE_SCALE = 10**7

# Customers with at most this many distinct items have their votes aggregated in a single task.
LARGE_ACCOUNT = 10_000


def item_recommendations(
    spark: SparkSession,
    source: str,
    cutoff: date = defaults.LAST_QUARTER_START,
    per_customer: int = 5,
    min_shared_orders: int = MIN_SHARED_ORDERS,
    min_strength: float = MIN_STRENGTH,
) -> DataFrame:
    """Recommend to each customer known at `cutoff` the top items that only other customers had bought by then.

    Association rules are filtered only by `min_shared_orders` and `min_strength`, with no cap per item.
    An item's rule strengths sum to less than its mean basket size, which bounds its number of rules.
    """
    lines = open_shop(spark, source).with_anonymous_orders().priced_lines
    return recommend_items(
        lines, cutoff, per_customer, min_shared_orders, min_strength
    ).reported()


def recommend_items(
    priced_lines: DataFrame,
    cutoff: date,
    per_customer: int,
    min_shared_orders: int,
    min_strength: float,
) -> BacktestResult:
    """Build recommendations and backtest them on later purchases against a baseline that ranks by buyer count."""
    columns = (
        "purchase_key AS basket",
        "customer_key",
        f"{ORDER_TIME} < {literal(cutoff)} AS is_known",
    )
    orders = Baskets.gather(
        priced_lines.filter("customer_key IS NOT NULL").selectExpr(
            *columns, "item_key AS item"
        )
    )
    purchases = orders.rows.selectExpr(
        "customer_key", "is_known", "explode(items) AS item_key"
    )
    train = purchases.filter("is_known")
    holdout = purchases.filter("NOT is_known")
    purchased = materialize(
        train.groupBy("customer_key", "item_key").agg(F.count("*").alias("times")),
        "owned",
    )
    popularity = purchased.groupBy("item_key").agg(
        F.count("*").alias("buyers"), F.sum("times").alias("orders")
    )
    baskets, items, large_accounts = run_concurrently(
        purchased.sparkSession,
        [
            lambda: Baskets.measured(
                orders.rows.filter("is_known").select("basket", "items")
            ),
            lambda: materialize(
                with_global_row_number(popularity, ["-buyers", "item_key"], "place"),
                "items",
            ),
            lambda: materialize(
                purchased.groupBy("customer_key")
                .count()
                .filter(f"count > {LARGE_ACCOUNT}"),
                "accounts",
            ),
        ],
    )
    candidates = _build_fallback_candidates(items, per_customer).union(
        _build_co_purchase_candidates(items, baskets, min_shared_orders, min_strength)
    )
    candidates = size_aware_lookup_join(
        candidates,
        items.select("place", "orders"),
        "place",
        spread_by="item_key",
        how="inner",
    )
    per_item = candidates.groupBy("item_key").agg(
        expr("collect_list(struct(place, orders, votes)) AS proposals")
    )
    seed_items = size_aware_lookup_join(
        purchased,
        materialize(per_item, "proposals"),
        "item_key",
        spread_by="customer_key",
    )
    top_items = (
        items.filter(f"place <= {per_customer}").select("place", "orders").collect()
    )

    def rank_candidates(seeds: DataFrame) -> DataFrame:
        return _select_top_candidates(
            _get_unpurchased_candidates(seeds, top_items), baskets.count, per_customer
        )

    if large_accounts.isEmpty():
        ranked = rank_candidates(_partition_by_customer(seed_items))
    else:
        small, large = (
            lookup_join(seed_items, large_accounts, ["customer_key"], how)
            for how in ("left_anti", "left_semi")
        )
        ranked = rank_candidates(_partition_by_customer(small)).union(
            rank_candidates(large)
        )
    item_lookup = items.select("place", "item_key")
    recs = size_aware_lookup_join(
        materialize(ranked, "offers"),
        item_lookup,
        "place",
        spread_by="customer_key",
        how="inner",
    )

    hits = recs.join(holdout.hint("merge"), ["customer_key", "item_key"], "left_semi")
    scores = hits.selectExpr(
        "count_if(by_model) AS model_hits", "count_if(NOT by_model) AS baseline_hits"
    ).first()
    model_recs = recs.filter("by_model").selectExpr(
        "customer_key", "CAST(rec_rank AS BIGINT) AS rec_rank", "item_key"
    )
    return BacktestResult("Item recommendations", model_recs, scores.asDict())


def _build_fallback_candidates(items: DataFrame, per_customer: int) -> DataFrame:
    """Build each item's fallback candidates as (item_key, place, votes), where `place` is the popularity rank.

    An item emits its own rank with null votes, which excludes it as purchased, and the next few ranks with
    zero votes. A customer's most popular unpurchased items always rank just below a purchased item or at
    the very top, so every customer's list can be filled.
    """
    neighbours = f"array(struct(place, NULL AS votes), {_next_ranks_expr('place', per_customer)})"
    return items.selectExpr("item_key", f"inline({neighbours})")


def _build_co_purchase_candidates(
    items: DataFrame, baskets: Baskets, min_shared_orders: int, min_strength: float
) -> DataFrame:
    """Build each item's co-purchase candidates, with votes proportional to P(other | item) - P(other)."""
    pairs = frequent_pairs(baskets, min_shared_orders).selectExpr(
        "*", "stack(2, a, b, b, a) AS (item_key, other)"
    )
    pairs = size_aware_lookup_join(
        pairs, items.select("item_key", "orders"), "item_key", spread_by="other"
    )
    other_items = items.selectExpr(
        "item_key AS other", "orders AS other_orders", "place"
    )
    strength = (
        f"together / (orders + {SHRINKAGE_ORDERS}) - other_orders / {baskets.count}"
    )
    return (
        size_aware_lookup_join(pairs, other_items, "other", spread_by="item_key")
        .filter(f"{strength} >= {min_strength}")
        .selectExpr(
            "item_key", "place", f"floor(({strength}) * {_VOTE_SCALE}) AS votes"
        )
    )


def _partition_by_customer(seed_items: DataFrame) -> DataFrame:
    """Repartition by customer, so that the exploded candidates are aggregated and ranked without another shuffle."""
    # Rows fan out heavily after this step, so adaptive query execution must not coalesce the partitions.
    return seed_items.repartition(
        shuffle_partitions(seed_items.sparkSession), "customer_key"
    )


def _get_unpurchased_candidates(
    seed_items: DataFrame, top_items: Sequence[tuple[int, int]]
) -> DataFrame:
    """Sum votes per unpurchased candidate, from purchased items' `proposals` plus the (place, orders) `top_items`."""
    top_exprs = (
        f"array(struct({rank}L AS place, {orders}L AS orders, 0L AS votes))"
        for rank, orders in top_items
    )
    return (
        seed_items.selectExpr(
            "customer_key",
            "times",
            f"inline(concat({', '.join(['proposals', *top_exprs])}))",
        )
        .groupBy("customer_key", "place", "orders")
        .agg(
            expr("sum(times * votes) AS votes"),
            expr("bool_or(votes IS NULL) AS is_owned"),
        )
        .filter("NOT is_owned")
    )


def _select_top_candidates(
    candidates: DataFrame, total_orders: int, per_customer: int
) -> DataFrame:
    """Select each customer's top candidates, both by model score and by the popularity baseline.

    Spark applies the rank limit in every map task, so a shared guest account does not cause skew.
    """
    score = f"IF(by_model, votes + {POPULARITY_ORDERS * _VOTE_SCALE} * (orders / {total_orders}), 0)"
    rank = "row_number() OVER (PARTITION BY customer_key, by_model ORDER BY score DESC, place)"
    return (
        candidates.selectExpr("*", "explode(array(true, false)) AS by_model")
        .selectExpr("*", f"{score} AS score")
        .selectExpr("customer_key", "by_model", "place", f"{rank} AS rec_rank")
        .filter(f"rec_rank <= {per_customer}")
    )


def _next_ranks_expr(rank_col: str, count: int) -> str:
    return ", ".join(
        f"struct({rank_col} + {n} AS place, 0L AS votes)" for n in range(1, count + 1)
    )
