"""Exact set-similarity join with prefix filtering, for documents too similar for LSH banding to separate.

Under a global shingle ordering, two similar sets must share a shingle in their prefixes (Xiao et al., 2008).
Rare shingles sort first, so documents that share only a template are never compared. Shingles unique to one
component sort earlier still, since no cross-component pair can share them; this also prunes most of any
large, already connected cluster. Documents are indexed by shingle and set size, and each probes only the
sizes for which its remaining shingles could still reach the required overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from basketry.llm.arrays import list_array, segment_ids, struct_array
from basketry.llm.blocks import TextBlock, map_text_blocks
from basketry.llm.shingles import SimilarityConfig
from basketry.operators.joins import salted_lookup_join, shuffle_partitions
from basketry.sources.scratch import Workspace

_PARITY_WORDS = 8
_NODES_PER_TILE = 1024


def find_cross_component_pairs(
    nodes: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Given (node, component, text), return candidates (node, other) covering all cross-component near duplicates."""
    numerator, denominator = config.ratio
    entries = _with_index_cells(
        workspace.materialize(_build_prefixes(nodes, config, workspace)), workspace
    )

    # Partition each cell's comparisons into a grid: rows split the probe side and columns split the index side.
    max_splits = shuffle_partitions(nodes.sparkSession)
    grid_exprs = (
        f"least(ceil(count / greatest(members, {_NODES_PER_TILE})), {max_splits}) AS rows",
        f"least(ceil(members / {_NODES_PER_TILE}), {max_splits}) AS columns",
    )
    # Members of a shingle's main (largest) component are never compared with each other.
    cell_filter = f"""cell -> (cell.has_others OR NOT in_main) AND cell.size <= n_shingles
        AND {denominator} * cell.size >= {numerator} * n_shingles
        AND {denominator + numerator} * remaining >= {numerator} * (n_shingles + cell.size)"""
    probe_side = (
        entries.selectExpr("* EXCEPT (cells)", f"inline(filter(cells, {cell_filter}))")
        .selectExpr(
            "*",
            *grid_exprs,
            "explode(IF(in_main, array(false), array(false, true))) AS for_main",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(node), rows) AS tile_row",
            "explode(sequence(0L, columns - 1)) AS tile_column",
        )
    )
    index_side = (
        entries.filter("is_filed")
        .selectExpr(
            "* EXCEPT (cells)", "inline(filter(cells, cell -> cell.size = n_shingles))"
        )
        .selectExpr("*", *grid_exprs, "in_main AS for_main")
        .selectExpr(
            "*",
            "explode(sequence(0L, rows - 1)) AS tile_row",
            "pmod(xxhash64(node), columns) AS tile_column",
        )
    )

    total_size = "(a.n_shingles + b.n_shingles)"
    # Each shingle flips one parity bit, so Hamming distance is a lower bound on the size of the symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    join_conditions = [
        *(
            f"a.{key} = b.{key}"
            for key in ("shingle", "size", "for_main", "tile_row", "tile_column")
        ),
        "a.component != b.component AND (a.n_shingles > b.n_shingles OR a.node > b.node)",
        f"{denominator + numerator} * b.remaining >= {numerator} * {total_size}",
        f"{denominator + numerator}L * ({hamming_distance}) <= {denominator - numerator} * {total_size}",
    ]
    candidates = probe_side.alias("a").join(
        index_side.alias("b").hint("merge"), expr(" AND ".join(join_conditions))
    )
    return candidates.selectExpr("a.node", "b.node AS other").distinct()


def _build_prefixes(
    nodes: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return each node's prefix shingles that also occur in another component.

    `remaining` counts the shingles from that position onward. The smaller set of a pair can have fewer
    unmatched shingles, so only about the first half of the prefix is indexed (`is_filed`).
    """
    numerator, denominator = config.ratio

    def compute_shingle_sets(block: TextBlock) -> pa.Array:
        shingles, offsets = config.sets(block)
        parity = np.zeros((len(block), _PARITY_WORDS), np.uint64)
        np.bitwise_xor.at(
            parity,
            (segment_ids(offsets), (shingles >> 6) % _PARITY_WORDS),
            1 << (shingles & 63),
        )
        return struct_array(
            n_shingles=np.diff(offsets),
            shingles=list_array(shingles.view(np.int64), offsets),
            parity=list_array(
                parity.view(np.int64).ravel(), np.arange(len(offsets)) * _PARITY_WORDS
            ),
        )

    shingle_set_col = map_text_blocks(
        compute_shingle_sets,
        "n_shingles long, shingles array<long>, parity array<long>",
        "text",
    )
    shingle_sets = workspace.materialize(
        nodes.withColumn("set", shingle_set_col).select("node", "component", "set.*")
    )
    postings = shingle_sets.selectExpr(
        "node", "component", "explode(shingles) AS shingle"
    )
    is_shared = F.min("component") < F.max("component")
    counts = postings.groupBy("shingle").agg(
        count("*").alias("count"), is_shared.alias("is_shared")
    )
    counts = workspace.materialize(counts.filter("is_shared").drop("is_shared"))
    shared_postings = salted_lookup_join(
        postings.drop("component"),
        counts,
        "shingle",
        spread_by="node",
        how="inner",
        counts=counts,
    )
    remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    ranked = shared_postings.select(
        "node", "shingle", remaining.alias("remaining")
    ).join(shingle_sets.drop("shingles"), "node")
    prefixes = ranked.filter(f"{denominator} * remaining >= {numerator} * n_shingles")
    return prefixes.selectExpr(
        "*",
        f"{denominator + numerator} * remaining >= {2 * numerator} * n_shingles AS is_filed",
    )


def _with_index_cells(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each shingle's `count`, its `cells` (indexed nodes grouped by set size) and an `in_main` flag.

    `in_main` marks nodes in the shingle's largest component. Shingles that have no indexed nodes or occur
    in only one component are dropped.
    """
    member_count = count("*").alias("members")
    by_component = (
        entries.groupBy("shingle", "component").agg(member_count).groupBy("shingle")
    )
    main_components = by_component.agg(
        expr("max(struct(members, component)) AS main"), F.sum("members").alias("count")
    )
    by_size = entries.filter("is_filed").groupBy(
        "shingle", col("n_shingles").alias("size")
    )
    cell_expr = "struct(size, members, lowest != main.component OR highest != main.component AS has_others)"
    shingle_stats = workspace.materialize(
        by_size.agg(
            member_count,
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
        )
        .join(main_components.filter("main.members < count"), "shingle")
        .groupBy("shingle", "main", "count")
        .agg(expr(f"collect_list({cell_expr}) AS cells"))
    )
    joined = salted_lookup_join(
        entries,
        shingle_stats,
        "shingle",
        spread_by="node",
        how="inner",
        counts=shingle_stats,
    )
    return joined.selectExpr("* EXCEPT (main)", "component = main.component AS in_main")
