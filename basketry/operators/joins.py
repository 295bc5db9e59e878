"""Strategies for joining a large, possibly skewed table to a lookup table."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from basketry.session import setting_in_bytes

# Spark compares its broadcast threshold to compressed file sizes, and the data expands by roughly
# this factor in memory. Sizes in this module are in-memory sizes.
_COMPRESSION_RATIO = 10
_MAX_BROADCAST_BYTES = 512 * 1024**2
_ROW_OVERHEAD_BYTES = 64

# Any key outside the top _MAX_HOT_KEYS by frequency accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1024
_MIN_ROWS_PER_SALT = 256

# Bytes of lookup data per 64-bit Bloom filter word, which gives one word for every few keys.
_BYTES_PER_FILTER_WORD = 1024
_MAX_FILTER_WORDS = 2**19


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of this in-memory size can be broadcast under the session's threshold."""
    threshold = setting_in_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    return size_in_bytes <= min(threshold * _COMPRESSION_RATIO, _MAX_BROADCAST_BYTES)


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's size as an in-memory hash table by scanning its strings and arrays."""
    row_size_expr = " + ".join(
        [
            f"{_ROW_OVERHEAD_BYTES}L",
            *(_estimated_bytes_sql(field.name, field.dataType) for field in df.schema),
        ]
    )
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").collect()[0][0]


def with_join_hint(lookup_df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table's measured size allows it, or a sort-merge hint otherwise.

    Spark's own estimate ignores `explode`, so without a hint it may broadcast the larger side.
    """
    return lookup_df.hint(
        "broadcast"
        if fits_broadcast(lookup_df.sparkSession, size_in_bytes)
        else "merge"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str | None = None,
) -> DataFrame:
    """Join on `keys` and an optional `where` condition, allowing adaptive query execution to split hot keys.

    Spark only splits a skewed join partition when both sides come directly from a shuffle, and a
    lookup table that was just grouped by the join key skips its shuffle. Adding the key hash to
    the join condition forces that shuffle without changing the result.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    conditions.append(
        f"hash({', '.join(key_aliases)}) = hash({', '.join(key_aliases.values())})"
    )
    if where:
        conditions.append(f"({where})")
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup_join` with salting to split hot keys regardless of session settings. See `salt_join_inputs`."""
    return lookup_join(
        *salt_join_inputs(df, lookup_df, key, spread_by, counts), [key, "salt"], how
    ).drop("salt")


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Broadcast a stored lookup table if its measured size allows. Otherwise use a salted sort-merge join."""
    if fits_broadcast(df.sparkSession, estimate_memory_bytes(lookup_df)):
        return lookup_join(df, broadcast(lookup_df), [key], how)
    salted_df, replicated_lookup_df = salt_join_inputs(df, lookup_df, key, spread_by)
    return lookup_join(
        salted_df, replicated_lookup_df.hint("merge"), [key, "salt"], how
    ).drop("salt")


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str | None = None,
) -> DataFrame:
    """Run `lookup_join` against a lookup table that is cheap to re-read and matches few rows.

    The table is broadcast if its measured size allows. Otherwise a Bloom filter of its keys is broadcast, and only
    rows that pass it are shuffled. The filter's size is capped; saturation only raises its false positive rate.
    """
    spark = df.sparkSession
    lookup_bytes = estimate_memory_bytes(lookup_df)
    num_words = min(lookup_bytes // _BYTES_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    while num_words and not fits_broadcast(spark, num_words * _ROW_OVERHEAD_BYTES):
        num_words //= 2
    if fits_broadcast(spark, lookup_bytes) or not num_words:
        return lookup_join(
            df, with_join_hint(lookup_df, lookup_bytes), keys, how, where
        )

    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index_expr = f"pmod(shiftright({hash_expr}, 18), {num_words})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = lookup_df.groupBy(expr(f"{word_index_expr} AS bloom_word")).agg(
        expr(f"bit_or({bitmask_expr}) AS bloom_bits")
    )
    might_contain = expr(
        f"{word_index_expr} = bloom_word AND (({bitmask_expr}) & ~bloom_bits) = 0"
    )
    joined_df = lookup_join(
        df.join(broadcast(bloom_filter), might_contain, "left_semi"),
        lookup_df.hint("merge"),
        keys,
        how,
        where,
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        df.join(broadcast(bloom_filter), might_contain, "left_anti"),
        allowMissingColumns=True,
    )


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both join inputs with an additional join key, `salt`.

    A hot key's rows are distributed across salt buckets by the hash of `spread_by`, and its lookup rows
    are replicated to each bucket. The hashes of those few keys are inlined in the query plan. Passing
    `counts`, with columns `key` and `count`, avoids a scan of `df` and cannot change the join result.
    """
    counts = df.groupBy(key).count() if counts is None else counts
    hash_expr = f"xxhash64(CAST({key} AS {df.schema[key].dataType.simpleString()}))"
    hot_keys = counts.filter(f"count >= {2 * _MIN_ROWS_PER_SALT}").selectExpr(
        f"{hash_expr} AS code", "count"
    )
    hashes_by_bucket_count = defaultdict(list)
    max_buckets = 4 * shuffle_partitions(df.sparkSession)
    for key_hash, row_count in hot_keys.orderBy(desc("count"), "code").head(
        _MAX_HOT_KEYS
    ):
        hashes_by_bucket_count[
            min(2 ** int(math.log2(row_count / _MIN_ROWS_PER_SALT)), max_buckets)
        ].append(f"{key_hash}L")
    when_clauses = " ".join(
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {n}L"
        for n, hashes in hashes_by_bucket_count.items()
    )
    bucket_count_expr = f"CASE {when_clauses} ELSE 1L END" if when_clauses else "1L"
    return (
        df.selectExpr("*", f"pmod(xxhash64({spread_by}), {bucket_count_expr}) AS salt"),
        lookup_df.selectExpr(
            "*", f"explode(sequence(0L, {bucket_count_expr} - 1)) AS salt"
        ),
    )


def compact_join_key(lookup_df: DataFrame, key: str) -> Column:
    """Return the key's hash, or the key itself if any hashes collide. Expects one lookup row per key."""
    key_hash = xxhash64(key)
    return (
        key_hash
        if lookup_df.groupBy(key_hash).count().filter("count > 1").isEmpty()
        else col(key)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_keys_in(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs in `other_df`, using a null-safe semi join."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def anti_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is absent from `other_df`. Unlike NOT IN, a null there excludes only null keys."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = other_df.selectExpr(
        *(f"{key} AS other_{key}" for key in keys)
    ).distinct()
    return df.join(
        distinct_keys, expr(" AND ".join(f"{key} <=> other_{key}" for key in keys)), how
    )


def _estimated_bytes_sql(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimated_bytes_sql(f"{value_expr}.{field.name}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"24 + nvl(aggregate({value_expr}, 0L, (total, one) -> total + {_estimated_bytes_sql('one', data_type.elementType)}), 0)"
    return (
        f"16 + nvl(octet_length({value_expr}), 0)"
        if isinstance(data_type, StringType | BinaryType)
        else "8"
    )
