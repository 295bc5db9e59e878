"""Analyses of the co-purchase graph, whose edges connect items bought in the same order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from basketry.affinity.itemsets import count_frequent_pairs, build_order_baskets
from basketry.operators.components import find_component_roots
from basketry.operators.joins import (
    fits_broadcast,
    lookup_join,
    size_aware_lookup_join,
    salted_lookup_join,
)
from basketry.operators.pairs import Baskets, frequent_pairs, count_cooccurring_items
from basketry.plans.warehouse import open_shop
from basketry.sources.scratch import Workspace, materialize, materialize_all

# Maximum basket size to expand into pairwise edges; larger baskets would produce too many.
LINKED_WIDTH = 16

_CHECKPOINT_INTERVAL = 2
_SCORE_ROW_BYTES = 32


def co_purchase_clusters(
    spark: SparkSession, source: str, min_orders: int = 3, min_percent: int = 5
) -> DataFrame:
    """Assign each sold item to a cluster, identified by the cluster's smallest item key.

    Two items share an edge if at least `min_orders` orders contain both, and those make up at least `min_percent`
    percent of the orders that contain either (Jaccard similarity). Clusters are the connected components.
    """
    baskets = build_order_baskets(open_shop(spark, source).priced_lines)
    edge_condition = (
        f"100 * together >= {min_percent} * (orders_a + orders_b - together)"
    )
    roots = find_component_roots(
        count_frequent_pairs(baskets, min_orders).filter(edge_condition)
    ).toDF("item_key", "cluster_key")
    sizes = roots.groupBy("cluster_key").agg(expr("count(*) + 1 AS cluster_size"))
    items = (
        baskets.item_counts()
        .selectExpr("item AS item_key")
        .join(roots, "item_key", "left")
        .selectExpr("item_key", "coalesce(cluster_key, item_key) AS cluster_key")
    )
    counts = sizes.toDF("cluster_key", "count")
    return salted_lookup_join(
        items, sizes, "cluster_key", spread_by="item_key", counts=counts
    ).fillna(1, "cluster_size")


def co_purchase_item_rank(
    spark: SparkSession, source: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each connected item's degree and PageRank, with edges weighted by shared order count."""
    baskets = build_order_baskets(
        open_shop(spark, source).with_anonymous_orders().priced_lines
    )
    items = materialize(
        count_cooccurring_items(baskets).selectExpr(
            "*", "monotonically_increasing_id() AS node"
        ),
        "items",
    )
    scores = _page_rank(baskets, items.select("item", "node"), steps, damping)
    return items.join(scores, "node").selectExpr(
        "item AS item_key", "partners AS neighbours", "score"
    )


def _page_rank(
    baskets: Baskets, nodes: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Run weighted PageRank, splitting each item's score equally across its co-occurrences in all baskets.

    Small baskets are aggregated into weighted edges once. For large ones, contributions are summed per basket,
    so an iteration costs one row per line rather than per pair. Edges are partitioned by destination, so
    an iteration aggregates incoming contributions map-side and shuffles about one row per item.
    """
    spark = nodes.sparkSession
    num_nodes = max(nodes.count(), 1)
    lines = size_aware_lookup_join(
        baskets.members().filter("width > 1"), nodes, "item", spread_by="basket"
    )
    node_baskets = Baskets.gather(lines.selectExpr("basket", "node AS item"))
    small_baskets = Baskets(
        node_baskets.rows.filter(f"size(items) <= {LINKED_WIDTH}"),
        node_baskets.count,
        LINKED_WIDTH,
    )
    edges, large_basket_items = materialize_all(
        links=_build_edges_by_destination(small_baskets),
        members=node_baskets.members()
        .filter(f"width > {LINKED_WIDTH}")
        .selectExpr("item AS node", "basket AS other", "width - 1 AS partners"),
    )
    can_broadcast = fits_broadcast(spark, num_nodes * _SCORE_ROW_BYTES)
    by_node = (
        edges.drop("other").union(large_basket_items.drop("other")).groupBy("node")
    )
    key_counts = None if can_broadcast else materialize(by_node.count(), "uses")

    def join_contributions(df: DataFrame, scores: DataFrame) -> DataFrame:
        contributions = scores.selectExpr("node", "score / weight AS share")
        if can_broadcast:
            return lookup_join(df, broadcast(contributions), ["node"])
        return salted_lookup_join(
            df, contributions, "node", spread_by="other", counts=key_counts
        )

    weight = F.sum("partners").alias("weight")
    scores = by_node.agg(weight, lit(1 / num_nodes).alias("score"))
    with Workspace(spark, "scores") as workspace:
        for step in range(1, steps + 1):
            edge_contributions = join_contributions(edges, scores).selectExpr(
                "other AS node", "partners", "partners * share AS received"
            )
            basket_contribution_expr = "sum(share) OVER (PARTITION BY other) - share"
            scores = (
                edge_contributions.union(
                    join_contributions(large_basket_items, scores).selectExpr(
                        "node", "partners", basket_contribution_expr
                    )
                )
                .groupBy("node")
                .agg(
                    weight,
                    expr(
                        f"{(1 - damping) / num_nodes}D + {damping}D * sum(received) AS score"
                    ),
                )
            )
            if step % _CHECKPOINT_INTERVAL == 0 and step < steps:
                scores = workspace.materialize(scores)
        return materialize(scores, "scores")


def _build_edges_by_destination(baskets: Baskets) -> DataFrame:
    edges = frequent_pairs(baskets, 1).selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "together AS partners"
    )
    return edges.repartition("other").sortWithinPartitions("other", "node")
