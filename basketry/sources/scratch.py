"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from basketry.session import run_concurrently
from basketry.sources.files import make_session_folder, remove_folder

_SCOPE = "basketry.scratch"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that unset.

    It goes away with the application, or with the `scratch_scope` in which it was made.
    """
    sc = spark.sparkContext
    if scope_folder := sc.getLocalProperty(_SCOPE):
        return f"{scope_folder}/{label}-{uuid.uuid4().hex}"
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = make_session_folder(
            spark, f"file://{tempfile.gettempdir()}", "basketry"
        )
        sc.setCheckpointDir(checkpoint_dir)
    return make_session_folder(spark, checkpoint_dir, label)


@contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[None]:
    """Delete all scratch folders created in the block on exit. Use only for work that returns no DataFrames."""
    sc = spark.sparkContext
    parent_scope = sc.getLocalProperty(_SCOPE)
    folder = scratch_folder(spark, label)
    sc.setLocalProperty(_SCOPE, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE, parent_scope)
        remove_folder(spark, folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back, so they are computed only once.

    Unlike a checkpoint, the written table supports column pruning and gives the optimizer
    accurate size statistics.
    """
    return _read_back(rows, f"{scratch_folder(rows.sparkSession, label)}/rows")


def materialize_all(**dfs_by_label: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    jobs = [partial(materialize, df, label) for label, df in dfs_by_label.items()]
    return (
        run_concurrently(next(iter(dfs_by_label.values())).sparkSession, jobs)
        if jobs
        else []
    )


class Workspace:
    """Context manager for intermediate tables that are deleted on exit. Materialize the final result elsewhere."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        remove_folder(self._spark, self._folder)

    def materialize(self, rows: DataFrame) -> DataFrame:
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        materialized_df = _read_back(rows, folder)
        self._tables[materialized_df] = folder
        return materialized_df

    def discard(self, materialized_df: DataFrame) -> None:
        """Delete an intermediate table's files before the context exits."""
        remove_folder(self._spark, self._tables.pop(materialized_df))


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
