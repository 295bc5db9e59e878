"""Tests for warehouse state after loads: quarantined records, reruns, restarts and repairs."""

from datetime import datetime

import pytest
from basketry.plans import incremental, ingest, repairs
from basketry.plans.warehouse import TABLES, Warehouse
from basketry.sources.exports import HEADER, read_export_lines
from basketry.sources.table import Table
from tests.expected import assert_matches_reference, rows
from tests.shops import LATE, order, write_shop

MAY, JUNE, JULY = (datetime(2023, month, 1) for month in (5, 6, 7))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def assert_matches_rebuild(warehouse: Warehouse, source: str) -> None:
    for name in TABLES:
        assert_matches_reference(
            warehouse.table(name).read().drop("payload_json"), name, source
        )


def test_watermark_is_exclusive_and_existing_flags_are_not_updated(spark, tmp_path):
    next_batch = [
        order(key, ts, landed=LATE)
        for key, ts in [("late", MAY), ("tied", JUNE), ("new", JULY)]
    ]
    fact_df = incremental.fct_purchases_incremental(
        spark, write_shop(tmp_path, [order("stored", JUNE), *next_batch])
    )
    assert rows(fact_df, "purchase_key", "is_returning_customer") == [
        ("new", True),
        ("stored", False),
    ]


def test_incremental_load_into_empty_table_inserts_all_rows(spark, tmp_path):
    fact_df = incremental.fct_purchases_incremental(
        spark, write_shop(tmp_path, [order("late", MAY, landed=LATE)])
    )
    assert rows(fact_df, "purchase_key") == [("late",)]


def test_export_load_is_idempotent_and_quarantines_only_invalid_lines(
    spark, tmp_path, warehouse
):
    # Synthetic export lines; all but the last in the file are intentionally malformed.
    valid = '2023-05-01 10:00:00 Z,"k,""1""",,1200,1.005,3,9.90,"[]"'
    invalid = [
        valid[:-1],
        valid + ",",
        valid.replace("1200", "1200 m"),
        valid.replace('"k,""1"""', '""'),
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "may 1+2.csv").write_text("\n".join([HEADER, "", *invalid, valid]))
    for _ in range(2):
        ingest.load_exports(read_export_lines(spark, str(inbox)), warehouse)

    records, quarantine = ingest.export_tables(warehouse)
    columns = ("file_name", "purchase_key", "customer_key", "service_fee")
    assert rows(records.read(), *columns) == [("may 1+2.csv", 'k,"1"', None, 1.01)]
    assert [reason for (reason,) in rows(quarantine.read(), "reason")] == [
        "bad_quoting",
        "missing_purchase_key",
        "unreadable_delivery_distance_line_meters",
        "wrong_field_count",
    ]


def test_reloading_file_ingests_only_appended_lines(spark, tmp_path, warehouse):
    # Synthetic export lines; "broken" is intentionally malformed.
    first, second = (
        f"2023-05-01 10:00:00 Z,{key},,1200,1,3,9.90,[]" for key in ("k1", "k2")
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for lines in ([first, "broken"], *[[first, "broken", second, first, "broken"]] * 2):
        (inbox / "may.csv").write_text("\n".join(lines))
        ingest.load_exports(read_export_lines(spark, str(inbox)), warehouse)
    records, quarantine = ingest.export_tables(warehouse)
    assert rows(records.read(), "purchase_key") == [("k1",), ("k1",), ("k2",)]
    assert rows(quarantine.read(), "line_text") == [("broken",)] * 2


def test_hidden_files_ignored_by_spark_raise_error(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    for name in ("a.csv", "_b.csv", ".c.csv"):
        (tmp_path / name).write_text(HEADER)
    with pytest.raises(ValueError, match=r"\['.c.csv', '_b.csv'\]"):
        read_export_lines(spark, str(tmp_path))
