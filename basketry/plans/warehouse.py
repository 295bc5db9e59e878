"""Warehouse layout: table definitions, storage paths and keys."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.exact import cast_decimals_to_double
from basketry.models.facts import ORDER_TIME
from basketry.models.shop import Shop
from basketry.sources.files import Journal, list_subfolders
from basketry.sources.raw import Landing
from basketry.sources.scratch import scratch_folder
from basketry.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    area: str
    key: tuple[str, ...]
    control_total: str
    dated_by: str | None = None


TABLES = {
    "dim_customer": TableSpec("analytics", ("customer_key",), "total_purchases"),
    "dim_item_history": TableSpec(
        "analytics", ("item_history_key",), "price_including_vat", "valid_from_utc"
    ),
    "dim_item": TableSpec("analytics", ("item_key",), "current_price_including_vat"),
    "dim_promo": TableSpec("analytics", ("promo_key",), "promo_length_days"),
    "fct_purchases": TableSpec(
        "analytics", ("purchase_key",), "total_basket_value", ORDER_TIME
    ),
    "fct_purchases_items": TableSpec(
        "analytics",
        ("purchase_item_key",),
        "quantity * item_price_at_purchase",
        ORDER_TIME,
    ),
    # Include order_date because category_date_key is null on every date when the category is null.
    "rep_category_performance": TableSpec(
        "reporting", ("category_date_key", "order_date"), "revenue", "order_date"
    ),
    "rep_item_performance": TableSpec(
        "reporting", ("item_date_key",), "revenue", "order_date"
    ),
}


@dataclass(frozen=True)
class Run:
    """Metadata for one load of the whole warehouse.

    `build` is set only for full builds and is an ID shared by all attempts. `since` is set only for repairs
    and is the date from which the facts and marts are recomputed.
    """

    landing: Landing
    clock: datetime
    build: str | None = None
    attempt: int = 1
    finished: bool = False
    since: date | None = None


class Snapshot(dict[str, DataFrame]):
    """Point-in-time DataFrames keyed by table name, with the table `versions` they were read from."""

    def __init__(self, tables: Mapping[str, Table]):
        super().__init__({name: table.read() for name, table in tables.items()})
        self.versions = {name: table.version() for name, table in tables.items()}


class Warehouse:
    """A folder of tables, grouped into areas, with a journal of the runs that loaded them.

    If no folder is given, a temporary warehouse in scratch space is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "warehouse")
        self._runs = Journal(spark, f"{self.folder}/_runs")

    def table(self, name: str) -> Table:
        """Return a dimension, fact or mart table by name."""
        return self.table_in(TABLES[name].area, name, TABLES[name].dated_by)

    def table_in(self, area: str, name: str, dated_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{area}/{name}", dated_by)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table that holds an input's rejected rows."""
        return self.table_in("quarantine", name)

    def tables(self, names: Iterable[str]) -> dict[str, Table]:
        return {name: self.table(name) for name in names}

    def last_run(self) -> Run | None:
        entry = self._runs.last()
        if entry is None:
            return None
        landed_before = entry["landed_before"] and datetime.fromisoformat(
            entry["landed_before"]
        )
        landing = Landing(self.spark, entry["source"], landed_before=landed_before)
        clock = datetime.fromisoformat(entry["clock"])
        since = entry.get("since") and date.fromisoformat(entry["since"])
        return Run(
            landing, clock, entry["build"], entry["attempt"], entry["finished"], since
        )

    def record_run(self, run: Run) -> None:
        entry = {
            "source": run.landing.folder,
            "landed_before": run.landing.landed_before
            and run.landing.landed_before.isoformat(),
            "clock": run.clock.isoformat(),
            "build": run.build,
            "attempt": run.attempt,
            "finished": run.finished,
            "since": run.since and run.since.isoformat(),
        }
        self._runs.add(entry, after=self._runs.last())

    def summary(self, with_attempt: bool = False) -> DataFrame:
        """Return each table's row count and control total, computed from the stored data."""

        def summarize_table(name: str) -> DataFrame:
            table = self.table(name)
            attempt_exprs = (
                [f"{table.notes()['attempt']}L AS written_in_attempt"]
                if with_attempt
                else []
            )
            total_expr = f"CAST(coalesce(sum({TABLES[name].control_total}), 0) AS DECIMAL(38,2)) AS control_total"
            return table.read().selectExpr(
                f"'{name}' AS dataset",
                "count(*) AS row_count",
                total_expr,
                *attempt_exprs,
            )

        return cast_decimals_to_double(
            reduce(DataFrame.union, map(summarize_table, TABLES))
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables that is unaffected by the next load."""
        return Snapshot(self.tables(TABLES))

    def summary_since(self, baseline: Snapshot) -> DataFrame:
        """Return the summary with each table's count of new or changed rows since `baseline` (as in EXCEPT ALL).

        Untouched rows cannot differ, so only written and removed rows are compared.
        """

        def count_changes(name: str) -> DataFrame:
            new_df, old_df = (
                df.drop("payload_json")
                for df in self.table(name).changes_since(baseline.versions[name])
            )
            signed_df = new_df.selectExpr("*", "1 AS step").union(
                old_df.selectExpr("*", "-1")
            )
            added_df = (
                signed_df.groupBy(new_df.columns)
                .agg(F.sum("step").alias("gained"))
                .filter("gained > 0")
            )
            return added_df.selectExpr(
                f"'{name}' AS dataset", "coalesce(sum(gained), 0) AS changed_rows"
            )

        return self.summary().join(
            reduce(DataFrame.union, map(count_changes, TABLES)).hint("merge"), "dataset"
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders left by earlier runs. They are safe to delete while no load is running."""
        areas = [
            area
            for area in list_subfolders(self.spark, self.folder)
            if not area.startswith("_")
        ]
        table_ids = [
            (area, name)
            for area in areas
            for name in list_subfolders(self.spark, f"{self.folder}/{area}")
        ]
        return [
            folder
            for table_id in table_ids
            for folder in self.table_in(*table_id).unused_folders()
        ]


def open_shop(spark: SparkSession, source: str, since: date | None = None) -> Shop:
    """Open the datasets at `source`, which is a built warehouse or a folder of landing tables.

    A warehouse is read from its stored tables. Landing tables are modelled on the fly. If `since` is set,
    earlier orders are not read.
    """
    warehouse = Warehouse(spark, source)
    run = warehouse.last_run()
    if run is None:
        return Shop(Landing(spark, source), since=since)
    if not run.finished:
        log.warning(
            "The last load of %s has not finished, so its tables may be of different ages",
            source,
        )
    stored_tables = {
        name: table
        for name, table in warehouse.tables(TABLES).items()
        if table.exists()
    }
    return Shop(run.landing, run.clock, since, stored_tables)
