"""Declarative column-level data tests and their evaluation."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from basketry.functions.text import to_sql_literals


@dataclass(frozen=True)
class Rules:
    """Data quality rules for one dataset.

    not_null         columns that must not be null; each null row is a failure
    nullable         alternatively, the only columns that may be null
    unique           a column that must be unique; each duplicated value is a failure
    relationships    foreign key column -> parent dataset; each orphaned row is a failure
    accepted_values  column -> allowed values; each distinct unexpected value is a failure
    """

    not_null: Sequence[str] | None = None
    nullable: Sequence[str] = ()
    unique: str | None = None
    relationships: Mapping[str, str] = field(default_factory=dict)
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class _Test:
    dataset: str
    column: str
    name: str
    suspect: str
    parent: str | None = None


# Failure count for a candidate value, based on its row count and whether it exists in the parent dataset.
_FAILURE_COUNT_SQL = """CASE test_name
    WHEN 'not_null' THEN suspects
    WHEN 'unique' THEN IF(suspects > 1, 1, 0)
    WHEN 'relationships' THEN IF(in_parent, 0, suspects)
    WHEN 'accepted_values' THEN least(suspects, 1) END"""


def evaluate(
    suite: Mapping[str, Rules], get_dataset: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per test, whether it passes or fails: (dataset, column_name, test_name, failures, passed).

    Each dataset is scanned once. The values needed by its own tests and by tests that reference it feed
    a single aggregation. No join is needed, and hot keys are partially aggregated before the shuffle.
    """
    tests = [
        test
        for name, rules in suite.items()
        for test in _tests(name, rules, get_dataset(name).columns)
    ]

    def select_test_values(name: str) -> DataFrame:
        structs = [
            f"IF({test.suspect}, struct({i} AS test, CAST({test.column} AS STRING) AS value, {is_own} AS own), NULL)"
            for i, test in enumerate(tests)
            for source, is_own in ((test.dataset, True), (test.parent, False))
            if source == name
        ]
        return (
            get_dataset(name)
            .selectExpr(f"inline(array({', '.join(structs)}))")
            .filter("test IS NOT NULL")
        )

    sources = dict.fromkeys(
        name for test in tests for name in (test.dataset, test.parent) if name
    )
    values_df = reduce(DataFrame.union, map(select_test_values, sources))
    placeholder_df = values_df.sparkSession.range(
        len(tests), numPartitions=1
    ).selectExpr("int(id)", "NULL", "NULL")
    labels = ", ".join(
        f"struct('{test.dataset}' AS dataset, '{test.column}' AS column_name, '{test.name}' AS test_name)"
        for test in tests
    )
    return (
        values_df.union(placeholder_df)
        .groupBy("test", "value")
        .agg(
            count_if("own").alias("suspects"),
            expr("bool_or(own IS FALSE) AS in_parent"),
        )
        .selectExpr("*", f"array({labels})[test] AS label")
        .selectExpr("*", "label.*")
        .groupBy("dataset", "column_name", "test_name")
        .agg(expr(f"sum({_FAILURE_COUNT_SQL}) AS failures"))
        .selectExpr("*", "failures = 0 AS passed")
    )


def _tests(dataset_name: str, rules: Rules, columns: Sequence[str]) -> Iterator[_Test]:
    for column in columns if rules.not_null is None else rules.not_null:
        if column not in rules.nullable:
            yield _Test(dataset_name, column, "not_null", f"{column} IS NULL")
    if rules.unique:
        yield _Test(dataset_name, rules.unique, "unique", f"{rules.unique} IS NOT NULL")
    for column, parent in rules.relationships.items():
        yield _Test(
            dataset_name, column, "relationships", f"{column} IS NOT NULL", parent
        )
    for column, allowed_values in rules.accepted_values.items():
        yield _Test(
            dataset_name,
            column,
            "accepted_values",
            f"{column} NOT IN ({to_sql_literals(allowed_values)})",
        )
