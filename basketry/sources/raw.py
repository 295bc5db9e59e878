"""Schemas and readers for the landing tables."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.text import MONEY_TYPE
from basketry.functions.times import literal
from basketry.session import scaled_shuffle_partitions
from basketry.sources.files import exists, size_of

SCHEMAS = {
    "purchase_logs_raw": f"""
        purchase_key STRING, time_order_received_utc STRING, customer_key STRING,
        delivery_distance_line_meters BIGINT, service_fee {MONEY_TYPE}, courier_base_fee {MONEY_TYPE},
        total_basket_value {MONEY_TYPE}, item_basket_description STRING, landed_at TIMESTAMP_NTZ""",
    "item_logs_raw": """
        log_item_id STRING, item_key STRING, time_log_created_utc STRING, payload_json STRING,
        landed_at TIMESTAMP_NTZ""",
    "promos_raw": """
        item_key STRING, promo_start_date DATE, promo_end_date DATE, promo_type STRING,
        discount_in_percentage STRING, landed_at TIMESTAMP_NTZ""",
    "purchase_updates_raw": f"""
        purchase_key STRING, time_order_received_utc STRING, customer_key STRING,
        service_fee {MONEY_TYPE}, courier_base_fee {MONEY_TYPE}, courier_tip {MONEY_TYPE},
        total_basket_value {MONEY_TYPE}, item_basket_description STRING, landed_at TIMESTAMP_NTZ""",
    "branch_orders_raw": f"""
        order_id BIGINT, time_order_received_utc STRING, customer_key STRING,
        delivery_distance_line_meters BIGINT, service_fee {MONEY_TYPE}, courier_base_fee {MONEY_TYPE},
        total_basket_value {MONEY_TYPE}, item_basket_description STRING, landed_at TIMESTAMP_NTZ""",
    "order_file_lines": "file_name STRING, line_no BIGINT, line_text STRING",
}

# A row group is the smallest splittable unit of a Parquet file, and is rarely smaller than this.
_ROW_GROUP_BYTES = 8 * 1024**2

# Approximate upper bound on the ratio of in-memory size to file size for landing data.
_COMPRESSION_RATIO = 10

_LOG_POSITION_SQL = "concat(hex(_metadata.row_index), ':', hex(xxhash64(_metadata.file_path))) AS log_position"


@dataclass(frozen=True)
class Landing:
    """A landing folder with one `<table>.parquet` per table, optionally filtered by `landed_at`.

    If `branch` is set, orders are read from the second shop, which shares the catalog and promotions.
    """

    spark: SparkSession
    folder: str
    landed_from: datetime | None = None
    landed_before: datetime | None = None
    branch: bool = False

    def read(self, table: str, *extra_columns: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self._location(table))
        if self.landed_from:
            df = df.filter(f"landed_at >= {literal(self.landed_from)}")
        if self.landed_before:
            df = df.filter(f"landed_at < {literal(self.landed_before)}")
        return df.selectExpr("*", *extra_columns) if extra_columns else df

    def read_orders(self) -> DataFrame:
        """Read the selected shop's order log.

        Small logs are repartitioned by `purchase_key`, as staging would do anyway. Large logs include each row's
        `log_position`, which lets staging avoid shuffling the full rows.
        """
        table = self._order_table
        is_small = _is_small(self.spark, self._location(table))
        df = self.read(table) if is_small else self.read(table, _LOG_POSITION_SQL)
        if self.branch:
            df = df.selectExpr(
                "string(order_id) AS purchase_key", "* EXCEPT (order_id)"
            )
        return (
            df.repartition(self.spark.sparkContext.defaultParallelism, "purchase_key")
            if is_small
            else df
        )

    def read_spread(self, table: str) -> DataFrame:
        """Read a table and repartition it if it is small, to parallelize expensive per-row processing."""
        return repartition_if_small(self.read(table), self._location(table))

    def sized_shuffles(self) -> AbstractContextManager[None]:
        """Temporarily scale shuffle partitions to the size of the shop's orders, item logs and promotions."""
        tables = (self._order_table, "item_logs_raw", "promos_raw")
        existing_locations = [
            location
            for location in map(self._location, tables)
            if exists(self.spark, location)
        ]
        return scaled_shuffle_partitions(
            self.spark,
            _COMPRESSION_RATIO
            * sum(size_of(self.spark, location) for location in existing_locations),
        )

    @property
    def _order_table(self) -> str:
        return "branch_orders_raw" if self.branch else "purchase_logs_raw"

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def repartition_if_small(rows: DataFrame, location: str) -> DataFrame:
    """Repartition `rows` if the source files at `location` are too small to use all cores."""
    spark = rows.sparkSession
    return (
        rows.repartition(spark.sparkContext.defaultParallelism)
        if _is_small(spark, location)
        else rows
    )


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a landing table as its Parquet files arrive in `folder`."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def with_log_positions(orders: DataFrame) -> DataFrame:
    """Add `log_position` to orders from `read_landing_stream`, so staging can avoid shuffling the full rows."""
    return orders.selectExpr("*", _LOG_POSITION_SQL)


def _is_small(spark: SparkSession, location: str) -> bool:
    return (
        size_of(spark, location)
        < spark.sparkContext.defaultParallelism * _ROW_GROUP_BYTES
    )
