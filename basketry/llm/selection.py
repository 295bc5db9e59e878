"""Filter documents against a table of keys using semi and anti joins."""

from pyspark.sql import Column, DataFrame

from basketry.operators.joins import with_join_hint

# Size of one entry in Spark's hash table for 64-bit keys.
_BYTES_PER_ENTRY = 48


def semi_join_keys(
    docs: DataFrame, keys_df: DataFrame, key_col: str, key_expr: Column | None = None
) -> DataFrame:
    """Return the rows whose integer join key appears in `keys_df[key_col]`.

    The join key is `key_expr`, or `docs[key_col]` by default. `keys_df` should already be materialized.
    """
    return _join_keys(docs, keys_df, key_col, key_expr, "left_semi")


def anti_join_keys(
    docs: DataFrame, keys_df: DataFrame, key_col: str, key_expr: Column | None = None
) -> DataFrame:
    """Return the rows that `semi_join_keys` filters out."""
    return _join_keys(docs, keys_df, key_col, key_expr, "left_anti")


def _join_keys(
    docs: DataFrame, keys_df: DataFrame, key_col: str, key_expr: Column | None, how: str
) -> DataFrame:
    """Count the keys and broadcast them if they fit, to avoid shuffling text. Otherwise shuffle both sides by key."""
    keys_df = with_join_hint(
        keys_df.select(key_col), keys_df.count() * _BYTES_PER_ENTRY
    )
    return docs.join(
        keys_df,
        (docs[key_col] if key_expr is None else key_expr) == keys_df[key_col],
        how,
    )
