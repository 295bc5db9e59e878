"""Mix sources to target weights, filling each source's budget with whole documents.

Every document gets a seeded hash as its sampling key (`draw`). A source's budget is filled first with full epochs,
then with its lowest-keyed documents, leaving a small remainder. The remainder is a subset-sum problem, solved using
only the counts of the remaining documents by exact length. Each length's quota is then filled with its lowest keys.

The resulting plan has one row per source and one per selected length, so the texts themselves are sampled without
a shuffle. Fewer than sqrt(2n) distinct lengths can sum to n, which is a few hundred for most sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from basketry.operators.joins import size_aware_lookup_join
from basketry.operators.sequences import with_preceding_sum
from basketry.sources.scratch import Workspace, materialize

# The portion of a budget solved by dynamic programming. The DP table has about twice this many cells.
KNAPSACK_BUDGET = 1 << 16

# One (source, length) pair may dominate the corpus, so counts are bucketed by the sampling key's top bits (`lane`).
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Target composition of a data mix.

    `weights` maps sources to weights; omitted sources get 0. A sequence is assigned round-robin to the
    sources in code point order, nulls last. The total budget, `volume` times the corpus size, is split by
    weight. Each source is capped at `max_epochs` times its own size, and any excess is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs, self.seed) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return doc_id, source, size, source_size, the source's target, copies and taken (copies * size) for each row.

    `size` measures a document and defaults to its word count. Documents of size 0 or null are never sampled.
    Null is treated as its own source. Every row counts as a document regardless of its id, so duplicate rows
    may get different numbers of copies. The result depends on the rows and the seed, not on partitioning.
    """
    keyed = materialize(_with_sampling_keys(docs, config, size, col("doc_id")), "sizes")
    planned = _with_copies(keyed, *_plan_sampling(keyed, config))
    return planned.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return each row as many times as `plan_mix` samples it."""
    keyed = _with_sampling_keys(docs, config, size, struct("*").alias("row"))
    with Workspace(docs.sparkSession, "sizes") as workspace:
        planned = _with_copies(
            keyed, *_plan_sampling(workspace.materialize(keyed.drop("row")), config)
        )
    return planned.selectExpr("row", "explode(array_repeat(0, int(copies)))").select(
        "row.*"
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to sample so their total length is closest to `budget`.

    The result is optimal for budgets up to KNAPSACK_BUDGET. Any budget above that is first allocated by sampling
    the same fraction of every length, which preserves the length distribution and keeps the DP table small.
    """
    quotas = np.zeros(len(lengths), np.int64)
    if budget > KNAPSACK_BUDGET:
        fraction = (budget - KNAPSACK_BUDGET) / (lengths @ counts)
        carry = 0.0
        for length_idx in np.argsort(-lengths):
            carry += fraction * counts[length_idx] * lengths[length_idx]
            quotas[length_idx] = min(
                counts[length_idx], max(carry, 0) // lengths[length_idx]
            )
            carry -= quotas[length_idx] * lengths[length_idx]
    return quotas + _bounded_knapsack(
        lengths, counts - quotas, budget - lengths @ quotas, seed
    )


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Find the per-length counts whose total length is closest to `budget`, using binary splitting.

    Bundles of 1, 2, 4, ... documents can represent any count. They are shuffled to avoid bias towards any length.
    """
    limit = budget + min(budget, lengths.max(initial=0))
    bundles = []
    for length_idx, remaining in enumerate(
        np.minimum(counts, limit // lengths).tolist()
    ):
        num_docs = 1
        while remaining:
            bundles.append((length_idx, min(num_docs, remaining)))
            remaining = max(remaining - num_docs, 0)
            num_docs = 2 * num_docs
    np.random.default_rng(seed).shuffle(bundles)

    reachable = np.zeros(limit + 1, bool)
    last_bundle = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for bundle_idx, (length_idx, num_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = num_docs * lengths[length_idx]
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    quotas = np.zeros(len(lengths), np.int64)
    total = totals[np.argmin(np.abs(totals - budget))]
    while total:
        length_idx, num_docs = bundles[last_bundle[total]]
        quotas[length_idx] += num_docs
        total -= num_docs * lengths[length_idx]
    return quotas


def _with_sampling_keys(
    docs: DataFrame, config: MixConfig, size: Column | None, passthrough_col: Column
) -> DataFrame:
    """Compute each document's size, sampling key, bucket and join keys.

    `source_key` is the join key for the source, and `length_key` for (source, size). A null source sorts last.
    """
    size = regexp_count("text", lit(r"\S+")) if size is None else size
    keyed = docs.select(
        passthrough_col,
        "source",
        expr("coalesce(concat('+', source), '-') AS source_key"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )
    return keyed.selectExpr(
        "*",
        "concat(size, source_key) AS length_key",
        f"draw >> {64 - _BUCKET_BITS} AS lane",
    )


def _with_copies(df: DataFrame, sources: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `copies`, the number of times each row is sampled.

    Duplicate rows share a sampling key. They are ranked, in small buckets, only when a quota cutoff splits the tie.
    """
    joined = size_aware_lookup_join(df, sources, "source_key", spread_by="draw")
    joined = size_aware_lookup_join(joined, cutoffs, "length_key", spread_by="draw")
    copies_expr = "IF(size > 0, epochs + IF(lane <= last_lane OR draw <= cut, 1, 0), 0)"
    resolved = joined.withColumn("copies", expr(copies_expr))
    if cutoffs.filter("is_split").isEmpty():
        return resolved
    is_tied = expr("(is_split AND draw = cut) IS TRUE")
    tied = materialize(
        joined.filter(is_tied).withColumn("serial", monotonically_increasing_id()),
        "ties",
    )
    tied = with_preceding_sum(
        tied, "length_key", f"serial >> {_BUCKET_BITS}", ["serial"], "1", "earlier"
    )
    tied = tied.withColumn("copies", expr("epochs + IF(earlier < quota, 1, 0)"))
    return resolved.filter(~is_tied).unionByName(tied.drop("serial", "earlier"))


def _plan_sampling(sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, DataFrame]:
    """Return each source's bulk allocation and the highest sampled key (`cut`) for each length in its remainder.

    Per-bucket counts locate the bucket containing the cutoff, so only that bucket's keys need ranking.
    """
    doc_count = count("*").alias("documents")
    with Workspace(sizes.sparkSession, "quotas") as workspace:
        buckets = workspace.materialize(
            sizes.groupBy("source", "source_key", "size", "length_key", "lane").agg(
                doc_count
            )
        )
        sources = materialize(_plan_bulk_allocation(buckets, config), "sources")
        remaining = size_aware_lookup_join(
            buckets, sources, "source_key", spread_by="lane", how="inner"
        )
        remaining = remaining.filter(
            "size > 0 AND remainder > 0 AND (last_lane IS NULL OR lane > last_lane)"
        )
        quotas = workspace.materialize(_allocate_length_quotas(remaining, config.seed))
        bucket_cutoffs = workspace.materialize(
            _find_quota_cutoffs(remaining.join(quotas, "length_key"), "lane")
        )
        candidates = size_aware_lookup_join(
            sizes, bucket_cutoffs, "length_key", spread_by="draw", how="inner"
        ).filter("lane = cut")
        key_cutoffs = _find_quota_cutoffs(
            candidates.groupBy("length_key", "quota", "draw").agg(doc_count), "draw"
        )
        return sources, materialize(key_cutoffs, "cutoffs")


def _plan_bulk_allocation(buckets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full `epochs`, last bucket to get an extra copy (`last_lane`) and unfilled `remainder`.

    The remainder is at most KNAPSACK_BUDGET plus the size of one bucket.
    """
    target_size = "bigint(rint(target))"
    epoch_size = "greatest(source_size, 1)"
    targets = _compute_source_targets(buckets, config)
    targets = targets.selectExpr(
        "*",
        f"{target_size} DIV {epoch_size} AS epochs",
        f"{target_size} % {epoch_size} AS rest",
    )
    totals = buckets.groupBy("source_key", "lane").agg(
        expr("sum(size * documents) AS total")
    )
    totals = totals.withColumn(
        "spent", F.sum("total").over(Window.partitionBy("source_key").orderBy("lane"))
    )
    budget_filter = f"FILTER (WHERE spent <= rest - {KNAPSACK_BUDGET})"
    return (
        totals.join(targets, "source_key")
        .groupBy(targets.columns)
        .agg(
            expr(f"max(lane) {budget_filter} AS last_lane"),
            expr(f"max(spent) {budget_filter} AS spent"),
        )
        .selectExpr("* EXCEPT (rest, spent)", "rest - coalesce(spent, 0) AS remainder")
    )


def _find_quota_cutoffs(counts: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each length's quota is reached (`cut`).

    Also return the `quota` remaining for that value and whether it covers only some of its documents (`is_split`).
    """
    preceding = F.sum("documents").over(
        Window.partitionBy("length_key").orderBy(order_col)
    ) - col("documents")
    cutoffs = counts.withColumn("quota", col("quota") - preceding).filter(
        "quota BETWEEN 1 AND documents"
    )
    return cutoffs.selectExpr(
        "length_key", f"{order_col} AS cut", "quota", "quota < documents AS is_split"
    )


def _allocate_length_quotas(buckets: DataFrame, seed: int) -> DataFrame:
    """Choose how many documents of each length (`quota`) fill each source's remainder.

    Each `applyInArrow` group holds one source's distinct lengths, so it has at most sqrt(2 * source_size) rows.
    """

    def fit_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        doc_counts = group["documents"].to_numpy()
        quotas = fit_budget(sizes, doc_counts, group["remainder"][0].as_py(), seed)
        return pa.table({"length_key": group["length_key"], "quota": quotas}).filter(
            quotas > 0
        )

    lengths = buckets.groupBy("source_key", "remainder", "size", "length_key").agg(
        F.sum("documents").alias("documents")
    )
    return lengths.groupBy("source_key").applyInArrow(
        fit_source, "length_key string, quota long"
    )


def _compute_source_targets(lengths: DataFrame, config: MixConfig) -> DataFrame:
    """Compute target sizes by water-filling over one row per source.

    Sources reach their caps in order of size / weight. For each source, assuming all earlier ones are capped gives
    an allocation per unit weight for the rest. The highest such level is where iterative redistribution converges.
    """
    sources = lengths.groupBy("source", "source_key").agg(
        expr("sum(size * documents) AS source_size")
    )
    sources = sources.withColumns(
        {
            "weight": _source_weight(config),
            "most": col("source_size") * float(config.max_epochs),
        }
    )
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide("most", "weight"), "source_key")
    budget = F.sum("source_size").over(global_window) * float(config.volume)
    capped_total = F.sum(expr("IF(weight > 0, most, 0)")).over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = Window.orderBy(
        try_divide("most", "weight").desc(), desc("source_key")
    )
    level = try_divide(
        budget - coalesce(capped_total, lit(0)), F.sum("weight").over(desc_window)
    )
    target = least(
        "most", coalesce(F.max("level").over(global_window) * col("weight"), lit(0))
    )
    return sources.withColumn("level", level).select(
        "source_key", "source_size", target.alias("target")
    )


def _source_weight(config: MixConfig) -> Column:
    if not isinstance(config.weights, Mapping):
        weight_idx = (row_number().over(Window.orderBy("source_key")) - 1) % len(
            config.weights
        )
        return lit([float(weight) for weight in config.weights])[weight_idx]
    weight = when(lit(False), 0.0)
    for source, value in config.weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)
