"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Paths shrink by a constant factor per iteration. The edges of a high-degree node go through only
aggregations and salted joins, and are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketry.operators.joins import salted_lookup_join
from basketry.sources.scratch import Workspace, materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges with a < b, return (node, root) for each non-root node. The root is the component's minimum node."""
    with Workspace(input_edges.sparkSession, "stars") as workspace:
        edges = workspace.materialize(input_edges.selectExpr("b AS node", "a AS other"))
        while not _is_star_forest(edges):
            for step in (_large_star_step, _small_star_step):
                edges, previous_edges = workspace.materialize(step(edges)), edges
                workspace.discard(previous_edges)
        return materialize(edges.withColumnRenamed("other", "root"), "roots")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return (
        neighbours.filter("other > node")
        .selectExpr("other AS node", "least(node, least_other) AS other")
        .distinct()
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node_expr = "IF(other = least_other, node, other) AS node"
    return (
        _with_min_neighbour(edges)
        .selectExpr(node_expr, "least_other AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    node_flags = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(other < node) AS is_inner"))
    )
    return node_flags.filter("is_inner").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least_other"))
    return salted_lookup_join(edges, min_neighbours, "node", spread_by="other")
