import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from basketry.sources import table as tables
from basketry.sources.files import ConcurrentWriteError, Journal
from basketry.sources.scratch import Workspace, materialize, scratch_scope
from basketry.sources.table import Table
from tests.expected import rows

JANUARY = date(2023, 1, 10)
FEBRUARY = date(2023, 2, 10)
LATER = date(2023, 2, 20)
STORED = [(None, FEBRUARY, 0), ("a", JANUARY, 1), ("b", FEBRUARY, 2), ("b", LATER, 3)]


@pytest.fixture
def frame(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key STRING, day DATE, amount INT"
    )


@pytest.fixture
def table(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "data" / "my table"), dated_by="day")
    table.overwrite(frame(*STORED))
    return table


def rows_on_disk(table: Table) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.folder).rglob("*.parquet")
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_merge_replaces_matched_keys_and_is_idempotent(table, frame):
    changes = [(None, LATER, 7), ("b", LATER, 8), ("c", LATER, 9), ("c", LATER, 9)]
    for _ in range(2):
        table.merge(frame(*changes), ["key"])
        assert rows(table.read()) == [changes[0], STORED[1], *changes[1:]]
    assert rows(table.last_added()) == changes


def test_merge_does_not_rewrite_unaffected_files(table, frame):
    january_files = [path for path in table.read().inputFiles() if "2023-01" in path]
    table.merge(frame(("b", LATER, 8)), ["key"])
    assert january_files and set(january_files) < set(table.read().inputFiles())


def test_small_merge_into_large_table_writes_only_changed_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(20_000).selectExpr("id", "0 AS amount"))
    for amount in (1, 2):
        table.merge(spark.sql(f"SELECT 7L AS id, {amount} AS amount"), ["id"])
    table.merge(spark.sql("SELECT 8L AS id, 3 AS amount, 'new column' AS note"), ["id"])
    assert 20_000 < rows_on_disk(table) <= 20_000 + 3 * 2
    assert tuple(
        table.read().selectExpr("count(*)", "sum(amount)", "count(note)").first()
    ) == (20_000, 5, 1)


@pytest.mark.parametrize("dated_by", [None, "day"])
def test_repeated_merges_stay_correct_and_clean_up_own_files(
    spark, tmp_path, frame, monkeypatch, dated_by
):
    monkeypatch.setattr(tables, "RETAINED_COMMITS", 3)
    rng, expected = random.Random(0), {
        f"k{n}": (f"k{n}", [JANUARY, LATER][n % 2], 0) for n in range(30)
    }
    Table(spark, str(tmp_path), dated_by).overwrite(frame(*expected.values()))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = Table(spark, str(tmp_path), dated_by)
    for iteration in range(9):
        deleted_key, *upserted_keys = (f"k{n}" for n in rng.sample(range(33), 5))
        changes = {
            key: (key, rng.choice([JANUARY, LATER]), iteration) for key in upserted_keys
        }
        table.merge(
            frame(*changes.values()),
            ["key"],
            outdated=frame((deleted_key, LATER, 0), *changes.values()),
        )
        expected = {
            key: row for key, row in (expected | changes).items() if key != deleted_key
        }
        assert rows(table.read()) == sorted(expected.values())
    assert table.unused_folders() == [str(previous_run_dir)]


def test_insert_new_preserves_existing_rows(table, frame):
    table.insert_new(frame(("a", LATER, 8), (None, LATER, 8), ("c", LATER, 9)), ["key"])
    assert rows(table.read()) == [*STORED, ("c", LATER, 9)]


def test_replace_since_supports_mid_month_cutoff(table, frame):
    table.replace_since(LATER, frame(("c", LATER, 9), ("too early", JANUARY, 9)))
    assert rows(table.read()) == [*STORED[:3], ("c", LATER, 9)]


def test_read_since_prunes_older_partitions(table):
    recent_df = table.read(since=LATER)
    assert rows(recent_df) == STORED[3:]
    assert all("2023-02" in path for path in recent_df.inputFiles())


def test_schema_evolves_to_match_incoming_data(table, frame):
    table.merge(frame(("b", LATER, 8)).withColumnRenamed("amount", "tip"), ["key"])
    assert table.read().columns == ["key", "day", "tip"]
    assert rows(table.read(), "key", "tip") == [(None, None), ("a", None), ("b", 8)]
    table.append(frame())
    assert rows(table.read(), "amount") == [(None,)] * 3


def test_failed_write_leaves_table_unchanged(table, frame):
    failing_df = frame(*STORED).selectExpr(
        "key", "day", "IF(amount = 3, raise_error('lost'), amount) AS amount"
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df, ["key"])
    assert rows(table.read()) == STORED


def test_reads_have_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    table.overwrite(frame())
    assert (rows(snapshot_df), rows(table.read())) == (STORED, [])


def test_stale_commit_raises_concurrent_write_error(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for iteration in range(11):
        previous_commit = journal.last()
        journal.add({"turn": iteration}, after=previous_commit)
    with pytest.raises(ConcurrentWriteError):
        journal.add({"turn": "too slow"}, after=previous_commit)
    assert journal.last() == {"turn": 10, "number": 11}


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_data_is_deleted_on_scope_or_workspace_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    with scratch_scope(spark, "batch"):
        scoped_file = get_first_input_file(materialize(spark.range(3), "numbers"))
    with Workspace(spark, "steps") as workspace:
        temp_df = workspace.materialize(spark.range(3))
        temp_file = get_first_input_file(temp_df)
        result_file = get_first_input_file(materialize(temp_df, "result"))
    assert (scoped_file.exists(), temp_file.exists(), result_file.exists()) == (
        False,
        False,
        True,
    )


def test_changes_since_reads_only_modified_partitions(table, frame):
    table.append(frame(*((f"k{n}", LATER, n) for n in range(6))))
    table.merge(frame(("k0", LATER, 7)), ["key"])
    version = table.version()
    table.merge(frame(("k0", LATER, 8), ("k1", LATER, 9)), ["key"])
    added_df, removed_df = table.changes_since(version)
    assert rows(added_df) == [("k0", LATER, 8), ("k1", LATER, 9)]
    assert rows(removed_df) == [("k0", LATER, 7), ("k1", LATER, 1)]
    assert not any(
        "2023-01" in path for path in added_df.union(removed_df).inputFiles()
    )
