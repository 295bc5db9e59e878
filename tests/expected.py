"""Helpers to compute expected results from the reference SQL and compare DataFrames against them."""

from datetime import date
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrame

from basketry.definitions import build_definition_sql
from tests.shops import COLUMNS

Result = tuple[list[str], list[tuple]]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or the given columns as sorted tuples, converting decimals to floats."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_result(df: DataFrame) -> Result:
    return df.columns, rows(df)


def run_sql(query: str, data_dir: str) -> Result:
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(query)
        return relation.columns, _sort_rows(relation.fetchall())


def reference_rows(name: str, data_dir: str) -> list[dict]:
    """Return the rows of a reference query as dicts, for use in brute-force checks."""
    columns, records = run_sql(build_definition_sql(name), data_dir)
    return [dict(zip(columns, row)) for row in records]


def assert_results_equal(actual: Result, expected: Result) -> None:
    assert actual[0] == expected[0]
    assert len(actual[1]) == len(expected[1])
    for actual_row, expected_row in zip(actual[1], expected[1]):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_reference(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `df` has exactly the rows of the reference query, comparing only the columns in `df`."""
    query = f"SELECT {', '.join(df.columns)} FROM ({build_definition_sql(name)})"
    assert_results_equal(collect_result(df), run_sql(query, data_dir))


def _sort_rows(records: list) -> list[tuple]:
    normalized = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in records
    ]
    return sorted(
        normalized,
        key=lambda row: [
            (v is not None, str(v) if isinstance(v, date) else v) for v in row
        ],
    )
