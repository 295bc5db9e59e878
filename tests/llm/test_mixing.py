import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from basketry.llm.mixing import MixConfig, fit_budget, mix_sources, plan_mix
from basketry.llm.token_counts import token_count
from basketry.sources.scratch import materialize
from tests.expected import rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, words

SOURCES = {
    "": 40,
    "B": 300,
    "a": 3000,
    "b": 5,
    "é": 200,
    "～": 90,
    "\U0001f36b": 400,
    None: 200,
}


def expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping sources at two epochs and iteratively redistributing the excess."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (budget - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        allocations = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def test_small_budget_fit_matches_brute_force_optimum():
    rng = random.Random(0)
    for seed in range(300):
        lengths, counts = np.array(rng.sample(range(1, 60), 4)), np.array(
            rng.choices(range(6), k=4)
        )
        budget = rng.randint(0, lengths @ counts)
        sampled_counts = fit_budget(lengths, counts, budget, seed)
        min_error = min(
            abs(lengths @ candidate - budget)
            for candidate in product(*map(range, counts + 1))
        )
        assert (
            np.all((sampled_counts >= 0) & (sampled_counts <= counts))
            and abs(lengths @ sampled_counts - budget) == min_error
        )


def test_large_budget_is_met_exactly_with_uniform_sampling_rate():
    lengths = np.arange(50, 5000)
    counts = 10**13 // lengths**2
    budget = int(lengths @ counts) // 3
    sampled_counts = fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ sampled_counts == budget
    assert sampled_counts / counts == pytest.approx(1 / 3, abs=1e-3)


def test_sources_meet_targets_regardless_of_partitioning(corpus):
    rng = random.Random(1)
    texts = [
        ("w " * rng.choice([7, rng.randint(1, 60)]), name)
        for name, n in SOURCES.items()
        for _ in range(n)
    ]
    texts += [(text, "a") for text in EDGE_CASE_TEXTS]
    docs = corpus((n, text, None, source) for n, (text, source) in enumerate(texts))
    config = MixConfig((3, 1, 2), 1.5)
    sizes = {
        name: sum(len(words(text)) for text, source in texts if source == name)
        for name in SOURCES
    }
    targets = expected_targets(
        sizes, dict(zip(SOURCES, [3, 1, 2] * 3)), 1.5 * sum(sizes.values())
    )

    plan = rows(plan_mix(docs, config))
    totals = Counter()
    assert [row[1:3] for row in plan] == [
        (source, len(words(text))) for text, source in texts
    ]
    for _, source, size, source_size, target, copies, sampled_size in plan:
        assert (source_size, target, sampled_size) == (
            sizes[source],
            pytest.approx(targets[source]),
            size * copies,
        )
        assert abs(copies - target / source_size) < 1 if size else copies == 0
        totals[source] += sampled_size
    assert totals == {source: round(target) for source, target in targets.items()}

    mixed_df = mix_sources(docs.repartition(5, "text"), config)
    assert mixed_df.columns == docs.columns
    assert rows(mixed_df, "doc_id") == [
        (row[0],) for row in plan for _ in range(row[5])
    ]
    assert rows(plan_mix(docs, MixConfig((3, 1, 2), 1.5, seed=1))) != plan


def test_named_weights_apply_to_token_counts(corpus, vocabulary):
    docs = corpus(
        (n, make_prose(n, 5 + n % 40), None, ["web", "books", "spam", None][n % 4])
        for n in range(400)
    )
    plan_df = plan_mix(
        docs,
        MixConfig({"web": 1, "books": 3, None: 1}, volume=0.5),
        token_count("text", vocabulary),
    )
    tokens_by_source = dict(rows(plan_df.groupBy("source").sum("taken")))
    tokens_per_weight = plan_df.selectExpr("sum(size) / 10").first()[0]
    assert tokens_by_source == pytest.approx(
        {
            "web": tokens_per_weight,
            "books": 3 * tokens_per_weight,
            "spam": 0,
            None: tokens_per_weight,
        },
        abs=0.5,
    )


def test_counts_duplicate_rows_and_null_ids_and_respects_max_epochs(corpus):
    docs = corpus([*[(1, "a b", None, "s")] * 3, *[(None, "c d", None, "s")] * 3])
    assert (
        sorted(rows(plan_mix(docs, MixConfig([1], volume=0.5)), "copies"))
        == [(0,)] * 3 + [(1,)] * 3
    )
    assert (
        rows(mix_sources(docs, MixConfig([1], volume=9)), "doc_id")
        == [(None,)] * 6 + [(1,)] * 6
    )


def test_broadcasting_cutoffs_avoids_shuffle_and_matches_shuffle_join(corpus, settings):
    docs = materialize(
        corpus((n, "w " * (n % 3 and n % 20), None, "ab"[n % 2]) for n in range(9000)),
        "docs",
    )
    mixed_df = mix_sources(docs, MixConfig((3, 2), 1.2))
    sampled_ids = rows(mixed_df, "doc_id")
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert rows(mix_sources(docs, MixConfig((3, 2), 1.2)), "doc_id") == sampled_ids


def test_large_sources_with_many_distinct_lengths_meet_targets_without_shuffling_texts(
    corpus, settings
):
    sources = ["a", "b", None]
    docs = materialize(
        corpus((n, "w", None, sources[n % 3]) for n in range(-30, 9000)), "docs"
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "16k")
    mixed_df = mix_sources(docs, MixConfig((3, 1, 2), 1.2), size=docs["doc_id"])
    sampled_sizes = [size for (size,) in rows(mixed_df, "doc_id")]
    totals = [
        sum(size for size in sampled_sizes if size % 3 == source_index)
        for source_index in range(3)
    ]
    assert totals == [
        round(1.2 * sum(range(9000)) * weight / 6) for weight in (3, 1, 2)
    ]
    assert min(sampled_sizes) > 0 and max(Counter(sampled_sizes).values()) == 2
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_quota_is_met_when_cutoff_falls_within_large_duplicate_group(corpus):
    docs = corpus(
        [
            *[(0, "a b", None, "s")] * 30_000,
            *((n, "a b", None, "s") for n in range(1, 101)),
        ]
    )
    assert mix_sources(docs, MixConfig([1], volume=1.5)).count() == 45_150
