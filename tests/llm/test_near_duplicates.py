from itertools import combinations

import numpy as np
import pytest

from basketry.llm import near_duplicates, prefix_filter
from basketry.llm.arrays import lengths_to_offsets
from basketry.llm.hyperminhash import (
    NUM_BUCKETS,
    choose_band_width,
    estimate_similarity,
    expected_collisions,
    sketch,
)
from basketry.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from basketry.llm.prefix_filter import find_cross_component_pairs
from basketry.llm.shingles import SimilarityConfig
from basketry.sources.scratch import Workspace
from tests.expected import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    components,
    perturb_text,
    make_prose,
    shingles,
)


def sketches(hash_sets: np.ndarray) -> np.ndarray:
    return sketch(
        np.sort(hash_sets).ravel(),
        lengths_to_offsets(np.full(len(hash_sets), hash_sets.shape[1])),
    )


def numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.mark.parametrize("size", [9, 90, 9000])
def test_register_match_rate_and_mean_estimate_approximate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (300, size * 10 // 9), np.uint64
    )
    left = sketches(hashes[:, :size])
    right = sketches(hashes[:, -size:])
    sizes = np.full(300, size)
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert estimate_similarity(left, right, sizes, sizes)[0].mean() == pytest.approx(
        0.8, abs=0.01
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketches(
        np.random.default_rng(0).integers(0, 2**64, (400, 2000), np.uint64)
    )
    observed = np.mean(
        [
            (registers == np.roll(registers, shift, axis=0)).sum(axis=1)
            for shift in range(1, 100)
        ]
    )
    assert observed == pytest.approx(
        expected_collisions(np.array([2000]), np.array([2000]))[0], rel=0.1
    )


@pytest.mark.parametrize("size", [9, 45, 900])
def test_lsh_banding_finds_pairs_at_similarity_threshold(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (3000, size * 10 // 9), np.uint64
    )
    matches = sketches(hashes[:, :size]) == sketches(hashes[:, -size:])
    band_width = choose_band_width(0.8, near_duplicates.MAX_FALSE_NEGATIVE_RATE)
    assert (
        matches[:, : NUM_BUCKETS // band_width * band_width]
        .reshape(3000, -1, band_width)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("percent, small_bucket", [(85, 8), (80, 1)])
def test_connected_components_match_all_pairs_comparison(
    corpus, settings, monkeypatch, percent, small_bucket
):
    if small_bucket == 1:
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 500)
    cluster_text = make_prose(1, 120)
    template = make_prose(2, 90)
    chain = [make_prose(3, 200)]
    for n in range(12):
        chain.append(perturb_text(chain[-1], n, 2))
    texts = [
        *(perturb_text(cluster_text, n, n % 6) for n in range(600)),
        *(f"{template} {make_prose(100 + n, 4 + n % 20)}" for n in range(100)),
        *chain,
        *EDGE_CASE_TEXTS * 2,
        *(make_prose(1000 + n, 60) for n in range(30)),
        *(
            "Two words",
            "two\nWORDS",
            "two words more",
            make_prose(4, 30_000),
            perturb_text(make_prose(4, 30_000), 0, 50),
        ),
        *(numbered_words("on", count) for count in (percent + 4, 104)),
        *(numbered_words("under", count) for count in (percent + 3, 104)),
    ]
    texts = dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    actual_df = find_near_duplicates(
        corpus(texts.items()), SimilarityConfig(percent / 100), small_bucket
    )
    roots = components(texts, percent)
    assert rows(actual_df) == sorted(
        (n, len(shingles(text)), roots[n], n == roots[n]) for n, text in texts.items()
    )


def test_shared_template_and_connected_cluster_yield_no_candidate_pairs(spark, corpus):
    template = make_prose(0, 100)
    cluster_text = make_prose(1, 100)
    texts = [
        *(f"{template} {make_prose(10 + n, 30)}" for n in range(300)),
        *(perturb_text(cluster_text, n, 1) for n in range(300)),
    ]
    nodes_df = corpus(enumerate(texts)).selectExpr(
        "doc_id AS node", "least(doc_id, 300) AS component", "text"
    )
    with Workspace(spark, "pairs") as workspace:
        assert find_cross_component_pairs(
            nodes_df, SimilarityConfig(), workspace
        ).isEmpty()


def test_prefix_filter_candidates_include_all_cross_component_edges(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "_NODES_PER_TILE", 4)
    texts = [perturb_text(make_prose(0, 100 + n % 7 * 3), n, n % 4) for n in range(200)]
    shingle_sets = list(map(shingles, texts))
    component_ids = [n if n % 3 else 0 for n in range(200)]
    edges = {
        frozenset((a, b))
        for a, b in combinations(range(200), 2)
        if component_ids[a] != component_ids[b]
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }
    nodes_df = corpus(enumerate(texts)).selectExpr(
        "doc_id AS node", "IF(doc_id % 3 = 0, 0, doc_id) AS component", "text"
    )
    with Workspace(spark, "pairs") as workspace:
        candidates = set(
            map(
                frozenset,
                rows(
                    find_cross_component_pairs(nodes_df, SimilarityConfig(), workspace)
                ),
            )
        )
    assert (
        len(edges) > 1000 and edges <= candidates and len(candidates) < 1.5 * len(edges)
    )


def test_duplicate_rows_are_kept_or_dropped_together_and_null_ids_are_kept(corpus):
    text = make_prose(0, 200)
    docs = corpus(
        [
            (1, text),
            (1, text),
            *[(2, perturb_text(text, 0, 1))] * 2,
            (None, text),
            (3, None),
            (4, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (1,), (1,), (3,), (4,)]
