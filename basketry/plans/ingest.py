"""Ingest order export files into the landing area."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from basketry.functions.exact import cast_decimals_to_double
from basketry.operators.joins import with_keys_in
from basketry.plans.warehouse import Warehouse
from basketry.session import run_concurrently
from basketry.sources.exports import (
    FIELD_PARSERS,
    accepted_records,
    classify_lines,
    rejected_lines,
)
from basketry.sources.raw import Landing
from basketry.sources.scratch import materialize
from basketry.sources.table import Table


def export_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the landing table for accepted records and the quarantine table for rejected lines."""
    return warehouse.table_in("landing", "exported_orders"), warehouse.quarantine(
        "exported_orders"
    )


def load_exports(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append the accepted records and rejected lines that have not been loaded yet.

    Lines are matched by file name and content, preserving duplicate counts. A file that was appended
    to or replaced therefore adds only its new lines, and reloading the same files is idempotent.
    """
    records_table, quarantine_table = export_tables(warehouse)
    classified = materialize(classify_lines(lines), "export-lines")

    def append_new_rows(table: Table, df: DataFrame) -> None:
        table.append(
            df.exceptAll(with_keys_in(table.read(), df, ["file_name"]))
            if table.exists()
            else df
        )

    outputs = {
        records_table: accepted_records(classified),
        quarantine_table: rejected_lines(classified),
    }
    run_concurrently(
        warehouse.spark,
        [partial(append_new_rows, table, df) for table, df in outputs.items()],
    )


def order_file_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest pending export files and return each distinct accepted record with its count as `copies`."""
    warehouse = Warehouse(spark, target)
    load_exports(Landing(spark, source).read("order_file_lines"), warehouse)
    records_table, _ = export_tables(warehouse)
    fields = [
        "purchase_key",
        *(name for name in FIELD_PARSERS if name != "purchase_key"),
    ]
    return cast_decimals_to_double(
        records_table.read().groupBy(*fields).agg(count("*").alias("copies"))
    )
