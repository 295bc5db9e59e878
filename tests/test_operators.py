"""Test each operator against a brute-force reference implementation in plain Python."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import pytest

from basketry.operators import pairs
from basketry.operators.components import find_component_roots
from basketry.operators.coverage import find_covered_intervals
from basketry.operators.joins import fits_broadcast, with_keys_in, anti_join_on_keys
from basketry.operators.quantiles import with_quantile_scores
from basketry.operators.sequences import (
    with_global_row_number,
    with_next_time,
    with_previous,
)
from basketry.operators.timeline import LONG_HISTORY_THRESHOLD, build_timeline
from tests.expected import rows

START = datetime(2023, 1, 1)


def random_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Generate timestamps mixing a one-minute burst, a few dense weeks and sparse outliers over years."""
    spans = (
        timedelta(minutes=1),
        timedelta(days=45),
        timedelta(days=45),
        timedelta(days=900),
    )
    return [
        START + rng.choice(spans) * rng.randint(-100, 400) / 400 for _ in range(count)
    ]


@pytest.mark.parametrize(
    "hot_events, limit",
    [
        (40, "10m"),
        (4 * LONG_HISTORY_THRESHOLD, "10m"),
        (4 * LONG_HISTORY_THRESHOLD, "-1"),
    ],
)
def test_timeline_as_of_join_returns_last_non_null_value(
    spark, settings, hot_events, limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", limit)
    rng = random.Random(hot_events)
    event_counts = {"hot": hot_events, "calm": 9, "once": 1}
    events = [
        (key, ts, rng.choice([None, *range(9)]))
        for key, n in event_counts.items()
        for ts in random_timestamps(rng, n)
    ]
    facts = [
        (key, ts)
        for key in (*event_counts, "unknown", None)
        for ts in [*random_timestamps(rng, 300), datetime(9999, 12, 31)]
    ]

    def get_value_as_of(key, as_of):
        history = [
            (ts, value)
            for event_key, ts, value in events
            if event_key == key and ts <= as_of and value is not None
        ]
        return max(history)[1] if history else None

    changes_df = spark.createDataFrame(
        events, "key STRING, valid_from TIMESTAMP_NTZ, value INT"
    )
    timeline = build_timeline(
        changes_df, "key", {"level": "max(value)"}, latest=["level"]
    )
    actual = rows(
        timeline.at(spark.createDataFrame(facts, "key STRING, at TIMESTAMP_NTZ"), "at")
    )

    assert Counter(row[:3] for row in actual) == Counter(
        (*fact, get_value_as_of(*fact)) for fact in facts
    )
    assert all(
        latest == get_value_as_of(key, datetime.max)
        for key, _, level, latest in actual
        if level is not None
    )


def test_timeline_merges_intervals_with_unchanged_values(spark):
    events = [
        ("a", START + timedelta(days=n), value)
        for n, value in enumerate([None, None, 1, 1, None, 2, 1])
    ]
    changes_df = spark.createDataFrame(
        events, "key STRING, valid_from TIMESTAMP_NTZ, value INT"
    )
    intervals_df = build_timeline(changes_df, "key", {"level": "max(value)"}).intervals
    day_ranges_df = intervals_df.selectExpr(
        "day(valid_from)", "IF(year(valid_to) = 2023, day(valid_to), NULL)", "level"
    )
    assert rows(day_ranges_df) == [(1, 3, None), (3, 6, 1), (6, 7, 2), (7, None, 1)]


def test_timeline_splits_hot_key_into_small_slices(spark):
    events_df = spark.range(20_000).selectExpr(
        "'hot' AS key",
        "TIMESTAMP_NTZ'2023-01-01' + make_dt_interval(0, 0, int(id) * 7) AS valid_from",
        "id",
    )
    slice_counts_df = (
        build_timeline(events_df, "key", {"level": "max(id)"})
        .sliced_intervals.groupBy("slice")
        .count()
    )
    assert slice_counts_df.selectExpr("max(count)").first()[0] <= 8


def test_with_next_time_handles_hour_boundaries_and_ties(spark):
    rng = random.Random(2)
    events = sorted(
        (rng.choice("ab"), ts, n) for n, ts in enumerate(random_timestamps(rng, 400))
    )
    df = spark.createDataFrame(
        rng.sample(events, len(events)), "key STRING, at TIMESTAMP_NTZ, n INT"
    )
    next_times = {a: b[1] for a, b in pairwise(events) if a[0] == b[0]}
    assert rows(with_next_time(df, "key", ["at", "n"], "until")) == [
        (*e, next_times.get(e)) for e in events
    ]


def test_with_previous_handles_hour_boundaries(spark):
    rng = random.Random(2)
    events = sorted(
        (rng.choice("ab"), ts, rng.random())
        for ts in sorted(set(random_timestamps(rng, 400)))
    )
    df = spark.createDataFrame(
        rng.sample(events, len(events)), "key STRING, at TIMESTAMP_NTZ, value DOUBLE"
    )
    previous_values = {b: a[2] for a, b in pairwise(events) if a[0] == b[0]}
    assert rows(with_previous(df, "key", "at", "value", "before")) == [
        (*e, previous_values.get(e)) for e in events
    ]


def test_global_row_number_is_consecutive_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert rows(with_global_row_number(spark.range(1000), ["-id"], "place")) == [
        (n, 1000 - n) for n in range(1000)
    ]


def test_quantile_scores_are_exact_and_equal_for_ties(spark):
    rng = random.Random(3)
    values = [
        rng.choice([1, 1, rng.randint(-50, 50), rng.randint(0, 10**12)])
        for _ in range(500)
    ]
    scored_df = with_quantile_scores(
        spark.createDataFrame(zip(values), "v LONG"), {"score": "v"}, levels=5
    )
    assert rows(scored_df) == sorted(
        (v, 1 + 5 * sum(other < v for other in values) // 500) for v in values
    )


def test_adjacent_intervals_merge_without_counting_as_overlap(spark):
    day_ranges = [(1, 5), (5, 9), (7, 12), (8, 9), (20, 20), (25, 22)]
    intervals = [
        ("a", date(2023, 1, start), date(2023, 1, end)) for start, end in day_ranges
    ]
    intervals_df = spark.createDataFrame(intervals, "k STRING, s DATE, e DATE")
    assert rows(find_covered_intervals(intervals_df, "k", "s", "e")) == [
        ("a", date(2023, 1, 1), date(2023, 1, 12), 3)
    ]
    assert rows(find_covered_intervals(intervals_df, "k", "s", "e", at_least=2)) == [
        ("a", date(2023, 1, 7), date(2023, 1, 9), 3)
    ]


def test_anti_and_semi_joins_are_null_safe(spark):
    keys_df = spark.createDataFrame([("a",), ("b",), (None,)], "k STRING")
    lookup_df = keys_df.filter("k IS DISTINCT FROM 'b'")
    assert rows(anti_join_on_keys(keys_df, lookup_df, ["k"])) == [("b",)]
    assert rows(with_keys_in(keys_df, lookup_df, ["k"])) == [(None,), ("a",)]


@pytest.mark.parametrize(
    "limit, largest",
    [("1m", 10 * 1024**2), ("100b", 1000), ("2GB", 512 * 1024**2), ("-1", -10)],
)
def test_broadcast_limit_scales_with_session_threshold_up_to_cap(
    spark, settings, limit, largest
):
    settings("spark.sql.autoBroadcastJoinThreshold", limit)
    assert fits_broadcast(spark, largest) and not fits_broadcast(spark, largest + 1)


@pytest.fixture
def mixed_baskets(spark, monkeypatch):
    """Return baskets above and below a lowered width threshold, some spanning several tiles, and their pair counts."""
    monkeypatch.setattr(pairs, "WIDE", 4)
    rng = random.Random(4)
    basket_items = [
        sorted(rng.sample(range(40), size))
        for size in [1, 2, 3, 4] * 12 + [5, 9, 9, 17, 17, 30]
    ]
    basket_items += [list(range(100, 110))] * 3
    item_rows = [
        (basket, item)
        for basket, items in enumerate(basket_items)
        for item in items + items[:1]
    ]
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    return (
        pairs.Baskets.gather(spark.createDataFrame(item_rows, "basket INT, item INT")),
        pair_counts,
    )


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_frequent_pairs_are_exact_with_wide_baskets(mixed_baskets, at_least):
    baskets, pair_counts = mixed_baskets
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    )
    assert rows(pairs.frequent_pairs(baskets, at_least)) == expected


def test_cooccurring_item_counts_are_exact_with_wide_baskets(mixed_baskets):
    baskets, pair_counts = mixed_baskets
    assert dict(rows(pairs.count_cooccurring_items(baskets))) == Counter(
        item for pair in pair_counts for item in pair
    )


def test_wide_basket_avoids_full_pair_expansion(spark):
    items_df = (
        spark.range(50_000)
        .selectExpr("0 AS basket", "id AS item")
        .union(spark.sql("VALUES (1, 7), (1, 8)"))
    )
    baskets = pairs.Baskets.gather(items_df)
    assert rows(pairs.pair_occurrences(baskets, 2), "basket", "a", "b") == [
        (0, 7, 8),
        (1, 7, 8),
    ]
    assert rows(pairs.count_cooccurring_items(baskets).groupBy("partners").count()) == [
        (49_999, 50_000)
    ]


def test_top_weighted_pairs_prunes_candidates_in_wide_basket(spark):
    items_df = spark.range(50_000).selectExpr(
        "0 AS basket", "id AS key", "IF(id = 40000, 3, 1) AS weight"
    )
    items_df = items_df.union(spark.sql("VALUES (1, 700, 1), (1, 800, 3)"))
    baskets = pairs.Baskets.gather(
        items_df.selectExpr("basket", "struct(key, weight) AS item")
    )
    assert rows(pairs.top_weighted_pairs(baskets, 20)) == [
        *((n, 40_000, 3) for n in range(19)),
        (700, 800, 4),
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1050, n) for n in range(1000, 1050)),
        *pairwise([2000, 2002, 2001, 2003, 2000]),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame([sorted(edge) for edge in edges], "a INT, b INT")
    )
    nodes = {node for edge in edges for node in edge}
    assert rows(roots_df) == sorted(
        (node, node // 1000 * 1000) for node in nodes - {0, 1000, 2000}
    )
