"""Near-duplicate detection using HyperMinHash and locality-sensitive hashing (LSH).

1. Sketch every document and collapse documents with identical shingle sets into a single node.
2. Assign nodes that match on a full band of registers to the same bucket. Small buckets generate all candidate
   pairs; large buckets only pair each member with the bucket's representative.
3. Prune candidates whose collision-corrected estimate is far below the threshold before shuffling any text.
   Verify the rest against their full shingle sets and compute connected components from the resulting edges.
4. Run an exact search on large buckets that still span multiple components to recover any edges step 2 skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, first

from basketry.llm.arrays import struct_array
from basketry.llm.blocks import TextBlock, map_text_blocks
from basketry.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_BYTES,
    choose_band_width,
    estimate_similarity,
    sketch,
)
from basketry.llm.prefix_filter import find_cross_component_pairs
from basketry.llm.selection import semi_join_keys, anti_join_keys
from basketry.llm.shingles import SimilarityConfig
from basketry.operators.components import find_component_roots
from basketry.operators.joins import lookup_join, salted_lookup_join
from basketry.sources.scratch import Workspace, materialize

# Maximum bucket size for which all candidate pairs are generated.
SMALL_BUCKET_SIZE = 8

# Probability that banding misses a pair exactly at the threshold. It drops steeply at higher similarities.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# Prune candidates whose estimated similarity is this many standard errors below the threshold.
_MARGIN = 6

_LINKS_PER_TASK = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    small_bucket_size: int = SMALL_BUCKET_SIZE,
    max_false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Cluster near duplicates and return doc_id, n_shingles, component_id and kept for each row.

    `component_id` is the smallest id in the connected component, and `kept` is true for that document.
    Texts with no words never match. Neither do rows with a null id, which get a null component and are kept.
    Rows sharing an id are treated as one document, so duplicate rows get the same result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = texts.select("doc_id", _sketch(config).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
        sketches = workspace.materialize(sketches)
        nodes = workspace.materialize(_deduplicate_shingle_sets(sketches))
        doc_digests = workspace.materialize(sketches.drop("registers"))
        workspace.discard(sketches)
        roots = _cluster_nodes(
            texts, nodes, config, small_bucket_size, max_false_negative_rate, workspace
        )
        clusters = lookup_join(nodes, roots, ["node"]).filter(
            "count > 1 OR root IS NOT NULL"
        )
        clusters = clusters.selectExpr("digest", "coalesce(root, node) AS root")
        assignments = salted_lookup_join(
            doc_digests, clusters, "digest", spread_by="doc_id"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "IF(doc_id IS NULL, NULL, coalesce(root, doc_id)) AS component_id",
        )
        return materialize(
            assignments.selectExpr("*", "doc_id <=> component_id AS kept"), "components"
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate with `find_near_duplicates`, keeping the document with the smallest id in each cluster."""
    return anti_join_keys(
        docs, find_near_duplicates(docs, config).filter("NOT kept"), "doc_id"
    )


def _cluster_nodes(
    texts: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
    small_bucket_size: int,
    max_false_negative_rate: float,
    workspace: Workspace,
) -> DataFrame:
    members = _find_shared_buckets(nodes, config, max_false_negative_rate, workspace)
    small_buckets = members.filter(f"count <= {small_bucket_size}")
    large_buckets = members.filter(f"count > {small_bucket_size}")
    candidates = workspace.materialize(
        _pair_within_buckets(small_buckets)
        .union(_pair_with_representative(large_buckets))
        .distinct()
    )
    filtered_pairs = workspace.materialize(
        _filter_by_estimated_similarity(
            candidates,
            _filter_to_nodes(nodes, _get_endpoints(candidates), workspace),
            config,
        )
    )

    required_nodes = _get_endpoints(filtered_pairs).union(large_buckets.select("node"))
    node_texts = workspace.materialize(
        _filter_to_nodes(
            texts.withColumnRenamed("doc_id", "node"), required_nodes, workspace
        ).distinct()
    )
    roots = _find_component_roots(
        workspace.materialize(
            _verify_pairs(filtered_pairs, node_texts, config, workspace)
        )
    )
    if large_buckets.isEmpty():
        return roots

    unresolved = workspace.materialize(_find_unresolved_members(large_buckets, roots))
    unresolved = unresolved.join(semi_join_keys(node_texts, unresolved, "node"), "node")
    cross_component_pairs = workspace.materialize(
        find_cross_component_pairs(unresolved, config, workspace)
    )
    return _find_component_roots(
        workspace.materialize(
            _verify_pairs(cross_component_pairs, node_texts, config, workspace).union(
                roots
            )
        )
    )


def _sketch(config: SimilarityConfig) -> Column:
    def hyperminhash(block: TextBlock) -> pa.Array:
        shingles, offsets = config.sets(block)
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(
                map(
                    xxhash.xxh3_128_digest,
                    TextBlock(shingles.view(np.uint8), 8 * offsets),
                ),
                pa.binary(),
            ),
            registers=pa.array(
                [row.tobytes() for row in sketch(shingles, offsets)], pa.binary()
            ),
        )

    return map_text_blocks(
        hyperminhash, "n_shingles long, digest binary, registers binary", "text"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest doc_id as `node` and its document `count`."""
    grouped = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
        "digest", "n_shingles"
    )
    return grouped.agg(
        F.min("doc_id").alias("node"),
        count("*").alias("count"),
        first("registers").alias("registers"),
    )


def _find_shared_buckets(
    nodes: DataFrame,
    config: SimilarityConfig,
    max_false_negative_rate: float,
    workspace: Workspace,
) -> DataFrame:
    """Return (bucket, node, count) for the members of every LSH bucket with more than one member."""
    band_width, (numerator, denominator) = (
        choose_band_width(config.threshold, max_false_negative_rate),
        config.ratio,
    )
    band_bytes = band_width * REGISTER_BYTES
    band_hashes = [
        f"xxhash64({band}, substring(registers, {1 + band * band_bytes}, {band_bytes}))"
        for band in range(NUM_BUCKETS // band_width)
    ]
    # Skip sets so small that one extra shingle puts similarity below the threshold; they can only match exactly.
    eligible_nodes = nodes.filter(
        f"{denominator} * n_shingles >= {numerator} * (n_shingles + 1)"
    )
    members = eligible_nodes.selectExpr(
        f"explode(array({', '.join(band_hashes)})) AS bucket", "node"
    )
    counts = workspace.materialize(
        members.groupBy("bucket").count().filter("count > 1")
    )
    return workspace.materialize(
        salted_lookup_join(
            members, counts, "bucket", spread_by="node", how="inner", counts=counts
        )
    )


def _pair_within_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(
        expr("sort_array(collect_set(node)) AS nodes")
    )
    exploded = buckets.selectExpr("nodes", "posexplode(nodes) AS (place, node)")
    return exploded.selectExpr("node", "explode(slice(nodes, 1, place)) AS other")


def _pair_with_representative(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's representative, the member with the largest total bucket size.

    If the members are edits of one document, this selects the original.
    """
    scored = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    representatives = scored.groupBy("bucket").agg(
        expr("max(struct(company, node)).node AS other")
    )
    pairs = salted_lookup_join(
        members.drop("count"), representatives, "bucket", spread_by="node", how="inner"
    )
    return pairs.filter("node != other").select("node", "other")


def _filter_by_estimated_similarity(
    pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    threshold, (numerator, denominator) = config.threshold, config.ratio

    @arrow_udf("boolean")
    def may_be_similar(
        left_registers: pa.Array,
        right_registers: pa.Array,
        left_sizes: pa.Array,
        right_sizes: pa.Array,
    ) -> pa.Array:
        registers = [
            TextBlock.of(side).data.view("<u2").reshape(-1, NUM_BUCKETS)
            for side in (left_registers, right_registers)
        ]
        estimate, n_buckets = estimate_similarity(
            *registers, left_sizes.to_numpy(), right_sizes.to_numpy()
        )
        return pa.array(
            estimate
            >= threshold
            - _MARGIN * np.sqrt(threshold * (1 - threshold) / n_buckets)
            - 2 / n_buckets
        )

    joined = _join_endpoints(pairs, nodes.select("node", "n_shingles", "registers"))
    size_columns = "n_shingles, other_n_shingles"
    joined = joined.filter(
        f"{denominator} * least({size_columns}) >= {numerator} * greatest({size_columns})"
    )
    joined = joined.filter(
        may_be_similar("registers", "other_registers", "n_shingles", "other_n_shingles")
    )
    return joined.select("node", "other")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    joined = _join_endpoints(
        pairs, _filter_to_nodes(texts, _get_endpoints(pairs), workspace)
    )
    return joined.filter(config.holds("text", "other_text")).select("node", "other")


def _get_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(node, other)) AS node")


def _filter_to_nodes(
    rows: DataFrame, nodes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Filter `rows` to `nodes`. Most nodes are unpaired, so this avoids shuffling their wide rows in each join."""
    return semi_join_keys(rows, workspace.materialize(nodes.distinct()), "node")


def _join_endpoints(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join `nodes` onto both endpoints of each pair. Joins are salted because one node may appear in most pairs."""
    other_nodes = nodes.toDF(
        *("other" if name == "node" else f"other_{name}" for name in nodes.columns)
    )
    pairs_with_other = salted_lookup_join(
        pairs, other_nodes, "other", spread_by="node", how="inner"
    )
    return salted_lookup_join(
        pairs_with_other,
        nodes,
        "node",
        spread_by="other",
        how="inner",
        counts=pairs.groupBy("node").count(),
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (node, component) for the members of buckets that span multiple components."""
    assignments = lookup_join(members, roots, ["node"]).selectExpr(
        "bucket", "node", "coalesce(root, node) AS component"
    )
    mixed_buckets = (
        assignments.groupBy("bucket")
        .agg(expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    counts = members.select("bucket", "count").distinct()
    unresolved = salted_lookup_join(
        assignments,
        mixed_buckets,
        "bucket",
        spread_by="node",
        how="left_semi",
        counts=counts,
    )
    return unresolved.select("node", "component").distinct()


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Compute connected components from materialized edges and return (node, root).

    Each task first converts its partition to star graphs, which reduces the number of iterations.
    """
    partitioned_links = links.repartition(links.count() // _LINKS_PER_TASK + 1)
    return find_component_roots(
        partitioned_links.mapInArrow(_to_star_edges, "a long, b long")
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while np.any(parents != parents[parents]):
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_leaf = nodes[parents] != nodes
    yield pa.record_batch({"a": nodes[parents][is_leaf], "b": nodes[is_leaf]})
