"""Incremental loads that handle late-arriving data by reprocessing only the stored rows it can affect."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import defaults
from basketry.functions.exact import cast_decimals_to_double
from basketry.functions.times import as_date
from basketry.models.dimensions import build_item_history
from basketry.models.shop import Shop
from basketry.operators.joins import lookup_join, with_keys_in, anti_join_on_keys
from basketry.plans.build import build_warehouse
from basketry.plans.incremental import replay, watermark
from basketry.plans.warehouse import TABLES, Run, Warehouse
from basketry.plans.waves import load_in_stages
from basketry.sources.raw import Landing
from basketry.sources.scratch import materialize
from basketry.sources.table import Table

LOOKBACK_DAYS = 14

_VERSION_KEY = ("item_key", "valid_from_utc", "log_item_id", "payload_json")


def merge_versions(history: Table, versions: DataFrame) -> None:
    """Merge new versions into the SCD Type 2 history, however late they arrive, and close their predecessors.

    Only stored versions that had not ended before their item's earliest incoming version are
    reprocessed. Only new versions and those whose validity interval changes are merged into the table.
    """
    if not history.exists():
        history.overwrite(build_item_history(versions))
        return
    versions = materialize(versions, "versions")
    earliest_starts = versions.groupBy("item_key").agg(
        F.min("valid_from_utc").alias("earliest")
    )
    affected = lookup_join(
        history.read(),
        earliest_starts,
        ["item_key"],
        "left_semi",
        "(valid_to_utc >= earliest) IS NOT FALSE",
    )
    new_versions = anti_join_on_keys(versions, affected, _VERSION_KEY)
    existing_versions = affected.selectExpr(
        "* EXCEPT (valid_to_utc)", "struct(valid_to_utc) AS as_stored"
    )
    recomputed = build_item_history(
        existing_versions.unionByName(new_versions, allowMissingColumns=True)
    )
    history.merge(
        recomputed.filter("NOT as_stored <=> struct(valid_to_utc)").drop("as_stored"),
        _VERSION_KEY,
    )


def merge_changed_keys(shop: Shop, warehouse: Warehouse, name: str) -> None:
    """Upsert all rows for dimension keys that have a new or changed row, leaving other keys unchanged."""
    table = warehouse.table(name)
    key = TABLES[name].key
    recomputed = materialize(shop.dataset(name), name)
    changed_rows = recomputed.exceptAll(table.read().to(recomputed.schema))
    table.merge(with_keys_in(recomputed, changed_rows, key), key)


def refresh_trailing_days(
    shop: Shop, warehouse: Warehouse, name: str, lookback_days: int
) -> None:
    """Recompute a fact table or mart starting `lookback_days` before its watermark; earlier days are unchanged."""
    table = warehouse.table(name)
    high_watermark = watermark(table)
    if high_watermark is None:
        table.overwrite(shop.dataset(name))
        return
    since = as_date(high_watermark) - timedelta(days=lookback_days)
    table.replace_since(since, replace(shop, since=since).dataset(name))


def repair_warehouse(
    landing: Landing,
    warehouse: Warehouse,
    clock: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Run a scheduled load that makes the dimensions, and the lookback window of facts and marts, match a rebuild.

    The window starts `lookback_days` before the latest stored order. A failed repair may already have
    advanced that watermark, so the next run starts no later than the failed run's start date.
    """
    high_watermark = watermark(warehouse.table("fct_purchases"))
    last_run = warehouse.last_run()
    since = (
        date.fromordinal(max(high_watermark.toordinal() - lookback_days, 1))
        if high_watermark
        else date.min
    )
    if last_run and last_run.since and not last_run.finished:
        since = min(since, last_run.since)

    def repair_table(shop: Shop, warehouse: Warehouse, name: str) -> None:
        table = warehouse.table(name)
        if name == "dim_customer" or not table.exists():
            table.overwrite(replace(shop, since=None, computed={}).dataset(name))
        elif name == "dim_item_history":
            merge_versions(table, shop.versions)
        elif table.dated_by:
            table.replace_since(since, replace(shop, since=since).dataset(name))
        else:
            merge_changed_keys(shop, warehouse, name)

    load_in_stages(
        Run(landing, clock, since=since), warehouse, repair_table, marts_since=since
    )


def warehouse_repair_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
    clock: datetime = defaults.AS_OF_TIME,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build the warehouse at `first_load`, repair it at `clock`, and return each table's totals and changed rows."""
    warehouse = Warehouse(spark, target)
    build_warehouse(
        Landing(spark, source, landed_before=first_load), warehouse, first_load
    )
    initial_snapshot = warehouse.snapshot()
    repair_warehouse(Landing(spark, source), warehouse, clock, lookback_days)
    return warehouse.summary_since(initial_snapshot)


def item_history_late_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = defaults.LOAD_CUTOFFS,
) -> DataFrame:
    """Load the item history in batches split by arrival time at `cutoffs`. The result matches a full rebuild."""
    history = Warehouse(spark, target).table("dim_item_history")
    for landed_from, landed_before in pairwise([None, *cutoffs, None]):
        merge_versions(
            history, Shop(Landing(spark, source, landed_from, landed_before)).versions
        )
    return cast_decimals_to_double(history.read().drop("payload_json"))


def category_mart_lookback_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the category mart after an initial load at `first_load` and a refresh of its lookback window."""
    refresh_fn = partial(refresh_trailing_days, lookback_days=lookback_days)
    return replay(
        spark, source, target, first_load, "rep_category_performance", refresh_fn
    )
