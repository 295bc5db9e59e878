import hashlib
import random
from collections import Counter, defaultdict

import pytest

from basketry.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    heavy_hitters,
    misra_gries,
)
from tests.expected import rows
from tests.llm.texts import EDGE_CASE_TEXTS, lowered

TEXTS = [
    *EDGE_CASE_TEXTS,
    "É",
    "é",
    "a b",
    "a  b",
    "X",
    *["Hot", "hOT"] * 30,
    *[f"pair {n // 2}" for n in range(40)],
]


@pytest.mark.parametrize(
    "counters", [1, 8, 1000], ids=["none heavy", "one heavy", "all heavy"]
)
def test_duplicate_groups_are_independent_of_heavy_hitter_threshold(corpus, counters):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[hashlib.sha256(lowered(text).encode()).digest()].append(doc_id)
    docs = corpus(enumerate(TEXTS))
    expected = [
        (n, max(ids), len(ids), n == max(ids), digest)
        for digest, ids in groups.items()
        for n in ids
    ]
    assert rows(find_exact_duplicates(docs, counters)) == sorted(expected)

    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == sorted(
        (max(ids), TEXTS[max(ids)]) for ids in groups.values()
    )


@pytest.mark.parametrize("counters", [1, 1000])
def test_handles_duplicate_rows_and_null_ids(corpus, counters):
    docs = corpus([(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b"), (1, "c")])
    assert rows(
        find_exact_duplicates(docs, counters), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[(None, None, 2, True)] * 2,
        (None, 1, 3, False),
        (1, 1, 1, True),
        *[(1, 1, 3, True)] * 2,
    ]
    assert rows(drop_exact_duplicates(docs, counters), "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
        (1, "c"),
    ]


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(0)
    values = [int(rng.paretovariate(0.5)) for _ in range(5000)]
    summary = misra_gries(
        (values[start : start + 100] for start in range(0, 5000, 100)), counters=19
    )
    assert len(summary) <= 19
    assert all(
        0 <= count - summary[value] <= 5000 / 20
        for value, count in Counter(values).items()
    )


def test_heavy_hitters_returns_only_verified_digests(spark):
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN 'warm' ELSE string(id) END"
    digests_df = spark.range(3000, numPartitions=4).selectExpr(
        "id AS doc_id", f"binary({digest_expr}) AS digest"
    )
    assert rows(heavy_hitters(digests_df, counters=19)) == [(b"hot", 2997, 1000)]
