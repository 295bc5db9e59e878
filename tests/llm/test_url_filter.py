"""Tests for URL filtering. All hosts and URLs are fictional."""

import random

import pytest

from basketry.llm.url_filter import build_trie, iter_matching_entries, evaluate_urls
from tests.expected import rows

BLOCK = ("net/", "example.com/de/", "Shop.example.org")
ALLOW = ("example.net/en/", "org/fr/", "example.org/ab/c")
CASES = {
    "https://a.b.Example.NET/en/1?x=/de/#y": (
        "a.b.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?to=/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/x": ("example.net:80", "/x", None, "allow"),
    "http://example.com/de/://a.org/fr/": (
        "example.com",
        "/de/://a.org/fr/",
        "example.com/de/",
        "block",
    ),
    "://shop.example.org": ("shop.example.org", "", "shop.example.org", "block"),
    "x://shop.example.org/ab/cd": (
        "shop.example.org",
        "/ab/cd",
        "shop.example.org",
        "block",
    ),
    "x://É.org/fr/\n"
    + "a/" * 50_000: ("É.org", "/fr/\n" + "a/" * 50_000, "org/fr/", "allow"),
    **dict.fromkeys([None, "", "example.net/x", "://"], ("", "", None, "allow")),
}


@pytest.fixture
def pages(spark):
    conflicting_columns = ("1 AS host", "2 AS rule", "3 AS match")
    return lambda input_rows: spark.createDataFrame(
        input_rows, "page_id LONG, url STRING"
    ).selectExpr("*", *conflicting_columns)


@pytest.mark.parametrize("characters", [1000, 19], ids=["one trie", "several tries"])
def test_longest_match_takes_precedence_and_blocklist_wins_ties(pages, characters):
    expected = [(n, *case) for n, case in enumerate(CASES.values())]
    assert (
        rows(
            evaluate_urls(
                pages(enumerate(CASES)), BLOCK, ALLOW, max_list_characters=characters
            )
        )
        == expected
    )


def test_handles_host_normalization_default_block_and_duplicate_rows(pages):
    input_rows = [
        (None, "http://someone@example.net.:8080/en/"),
        (1, "http://example.edu/"),
        (1, "http://example.edu/"),
    ]
    verdicts_df = evaluate_urls(
        pages(input_rows), BLOCK, ALLOW, default="block", bare_hosts=True
    )
    expected = [(None, "example.net", "allow"), *[(1, "example.edu", "block")] * 2]
    assert rows(verdicts_df, "page_id", "host", "verdict") == expected


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(0)

    def make_host_and_path() -> tuple[str, str]:
        path = "/" + "".join(rng.choices("ab/.", k=rng.randrange(5)))
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))), rng.choice(
            ["", path, path]
        )

    entries = {make_host_and_path() for _ in range(200)}
    trie = build_trie(["".join(entry) for entry in entries], [])
    for host, path in (make_host_and_path() for _ in range(2000)):
        host_matches = [
            (domain, path_prefix)
            for domain, path_prefix in entries
            if f".{host}".endswith(f".{domain}")
        ]
        expected = [
            domain + path_prefix
            for domain, path_prefix in host_matches
            if path.startswith(path_prefix)
        ]
        assert sorted(
            entry for _, _, entry in iter_matching_entries(*trie, host, path)
        ) == sorted(expected)


@pytest.mark.parametrize("entry", ["", "/path", "https://example.net/"])
def test_rejects_entry_without_leading_host(entry):
    with pytest.raises(ValueError, match="host"):
        build_trie([entry], [])
