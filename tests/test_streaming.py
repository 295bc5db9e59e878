"""Test that streaming results match batch results despite out-of-order rows, duplicates and crashes.

The first run on the second input file fails between two table commits, or right after the last commit.
"""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from basketry.plans.warehouse import Warehouse
from basketry.sources.exports import HEADER, read_export_stream
from basketry.sources.files import Journal
from basketry.sources.raw import read_landing_stream
from basketry.streaming import exports, orders, sales
from basketry.streaming.follower import Follower
from tests.expected import rows
from tests.shops import order, write_rows


@pytest.fixture
def follower(spark, tmp_path):
    return Follower(Warehouse(spark, str(tmp_path / "warehouse")))


@pytest.fixture
def run_and_die(monkeypatch):
    """Return a helper that runs a stream and injects a failure right after it commits to the given table."""
    original_add = Journal.add

    def run(start_query, table_name: str) -> None:
        def add_then_fail(journal, *args, **kwargs):
            original_add(journal, *args, **kwargs)
            if f"/{table_name}/" in journal.folder:
                raise OSError("the cluster went away")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(Journal, "add", add_then_fail)
            start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path, unruly_shop, follower, run_and_die):
    def run(table_name: str, stream_fn, fail_after_table: str) -> None:
        raw_rows = pq.read_table(f"{unruly_shop}/{table_name}.parquet").to_pylist()
        input_dir = tmp_path / "inbox"
        for file_index in range(3):
            write_rows(
                input_dir / f"{file_index}.parquet", table_name, raw_rows[file_index::3]
            )
            start_query = partial(
                stream_fn,
                read_landing_stream(
                    spark, str(input_dir), table_name, files_per_batch=1
                ),
                follower,
            )
            if file_index == 1:
                run_and_die(start_query, fail_after_table)
            else:
                start_query().awaitTermination()

    return run


def test_running_stream_ingests_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    runner = Follower(Warehouse(spark), interval="100 milliseconds")
    input_dir.mkdir()
    query = orders.stream_customers(
        read_landing_stream(spark, str(input_dir), "purchase_logs_raw"), runner
    )
    try:
        for count in (1, 2):
            staged_file = tmp_path / f"{count}.parquet"
            write_rows(
                staged_file,
                "purchase_logs_raw",
                [order(f"o{n}", "2023-05-01 10:00:00") for n in range(count)],
            )
            staged_file.rename(input_dir / staged_file.name)
            query.processAllAvailable()
            assert rows(runner.table(orders.CUSTOMERS).read(), "total_purchases") == [
                (count,)
            ]
    finally:
        query.stop()


def test_export_stream_recovers_from_failure_and_quarantines_malformed_lines(
    spark, tmp_path, follower, run_and_die
):
    # Synthetic export files; the second contains a deliberately truncated line.
    valid_line = "2023-05-01 10:00:00 Z,k,ann,1200,1,3,9.90,[]"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    start_query = partial(
        exports.follow_exports,
        read_export_stream(spark, str(input_dir), files_per_batch=1),
        follower,
    )
    (input_dir / "a.csv").write_text(f"{HEADER}\n{valid_line}\n\n{valid_line}\n")
    run_and_die(start_query, exports.EXPORTED_ORDERS)
    (input_dir / "b.csv").write_text(f"{valid_line[:30]}\n")
    start_query().awaitTermination()

    assert rows(follower.table(exports.LOAD_REPORT).read()) == [
        ("a.csv", 2, 2, 0, 19.8),
        ("b.csv", 0, 0, 1, 0.0),
    ]
    assert rows(follower.table(exports.EXPORTED_ORDERS).read(), "purchase_key") == [
        ("k",),
        ("k",),
    ]
    assert rows(follower.warehouse.quarantine("streamed_exports").read()) == [
        ("b.csv", valid_line[:30], "wrong_field_count")
    ]
