"""URL allowlist and blocklist filtering, using a broadcast trie over reversed host labels and path segments.

A rule is a host and a path prefix, such as `example.net/en/`. It matches that host and its subdomains
when the URL's path starts with the prefix. So `example.net` matches every path, whereas
`example.net/` does not match an empty one. The longest matching rule applies, and block rules
take precedence on ties.
"""

import string
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    regexp_extract,
    regexp_replace,
    translate,
)

from basketry.llm.blocks import whole_text
from basketry.sources.scratch import materialize

# In each Python worker, the trie's memory footprint is about twenty times the total length of the rules.
MAX_LIST_CHARACTERS = 16_000_000

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(:\d*)?\z"
_ROOT = 0

# Nodes are integer ids. An edge is "." plus a host label, or "/" plus a complete path segment. The rest of a
# rule's path (possibly empty) is stored at its terminal node, indexed by length, as a prefix of the next segment.
TrieEdges = dict[tuple[int, str], int]
RuleEntry = tuple[int, str, str]
TrieTerminals = dict[int, dict[int, dict[str, RuleEntry]]]


def evaluate_urls(
    pages: DataFrame,
    block: Collection[str],
    allow: Collection[str] = (),
    default: str = "allow",
    bare_hosts: bool = False,
    max_list_characters: int = MAX_LIST_CHARACTERS,
) -> DataFrame:
    """Return page_id, host, path, the best matching `rule` (or null) and the `verdict` for each (page_id, url) row.

    The host follows the first `://` and is ASCII-lowercased. `bare_hosts` also strips its credentials,
    port and trailing dot. The path excludes any query or fragment. A null URL, or one without `://`,
    has an empty host and path. If no rule matches, the verdict is `default`.

    Each trie is limited to `max_list_characters` plus one rule. Longer lists are processed in multiple passes.
    """
    if default not in ("allow", "block"):
        raise ValueError("default must be 'allow' or 'block'")
    sc = pages.sparkSession.sparkContext
    url = whole_text("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    if bare_hosts:
        host = regexp_replace(host, _HOST_STRIP_PATTERN, "")
    urls = pages.select(
        "page_id",
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    *earlier_batches, last_batch = _batch_rules(block, allow, max_list_characters)
    result_df = urls.selectExpr(
        "*",
        f"struct(0 AS length, '{default}' AS verdict, string(NULL) AS rule) AS best",
    )
    for batch in earlier_batches:
        trie = sc.broadcast(build_trie(**batch))
        result_df = materialize(_update_best_match(result_df, trie), "urls")
        trie.destroy()
    result_df = _update_best_match(result_df, sc.broadcast(build_trie(**last_batch)))
    return result_df.select("page_id", "host", "path", "best.rule", "best.verdict")


def build_trie(
    block: Collection[str], allow: Collection[str]
) -> tuple[TrieEdges, TrieTerminals]:
    edges, terminals = {}, {}
    for verdict, rules in (("allow", allow), ("block", block)):
        for rule in rules:
            host, slash, rest = rule.partition("/")
            host, path = host.translate(_LOWERCASE_TABLE), slash + rest
            if not host or host.endswith(":"):
                raise ValueError(f"An entry must start with its host: {rule!r}")
            *segments, prefix = path.split("/")
            node = _ROOT
            for edge in [f".{label}" for label in reversed(host.split("."))] + [
                f"/{segment}" for segment in segments
            ]:
                node = edges.setdefault((node, edge), len(edges) + 1)
            terminals.setdefault(node, {}).setdefault(len(prefix), {})[prefix] = (
                len(rule),
                verdict,
                host + path,
            )
    return edges, terminals


def iter_matching_entries(
    edges: TrieEdges, terminals: TrieTerminals, host: str, path: str
) -> Iterator[RuleEntry]:
    """Yield (length, verdict, rule) for each matching rule. The maximum tuple is the one that takes precedence."""
    host_node, segments = _ROOT, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := edges.get((host_node, f".{label}"))) is None:
            return
        node = host_node
        for segment in segments:
            for length, entries_by_prefix in terminals.get(node, {}).items():
                if entry := entries_by_prefix.get(segment[:length]):
                    yield entry
            if (node := edges.get((node, f"/{segment}"))) is None:
                break


def _batch_rules(
    block: Collection[str], allow: Collection[str], max_chars: int
) -> Iterator[dict[str, list[str]]]:
    batch, batch_chars = {"block": [], "allow": []}, 0
    for verdict, rules in (("block", block), ("allow", allow)):
        for rule in rules:
            if batch_chars >= max_chars:
                yield batch
                batch, batch_chars = {"block": [], "allow": []}, 0
            batch[verdict].append(rule)
            batch_chars += len(rule)
    yield batch


def _update_best_match(df: DataFrame, trie: Broadcast) -> DataFrame:
    @arrow_udf("length int, verdict string, rule string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best_matches = [
            max(iter_matching_entries(*trie.value, *url), default=None) for url in urls
        ]
        return pa.array(
            best_matches,
            pa.struct(
                {"length": pa.int32(), "verdict": pa.string(), "rule": pa.string()}
            ),
        )

    return df.withColumn("best", greatest("best", longest_match("host", "path")))
