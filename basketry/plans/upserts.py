"""Upserts that keep the catalog and promotions consistent with a full rebuild, using newly landed rows."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketry import defaults
from basketry.models import dimensions, staging
from basketry.models.shop import Shop
from basketry.operators.joins import lookup_join, with_keys_in
from basketry.plans.incremental import replay
from basketry.plans.warehouse import TABLES, Warehouse
from basketry.sources.scratch import materialize


def upsert_items(
    shop: Shop, warehouse: Warehouse, name: str, landed_from: datetime
) -> None:
    """Idempotently upsert log rows landed since `landed_from` into a catalog that reflects all earlier rows.

    An item's stored row summarizes its whole history. Earlier logs are read only if a new version has the
    same timestamp as the item's latest one, because the stored row alone cannot break the tie.
    """
    catalog = warehouse.table(name)
    key = TABLES[name].key
    if not catalog.exists():
        catalog.overwrite(shop.dim_item)
        return
    new_versions = materialize(
        Shop(replace(shop.landing, landed_from=landed_from)).landed_versions, "versions"
    )
    existing_items = materialize(
        with_keys_in(catalog.read(), new_versions, key), "items"
    )
    versions = new_versions.unionByName(
        _catalog_to_versions(existing_items), allowMissingColumns=True
    )

    join_keys = ["item_key", "time_log_created_utc"]
    latest_timestamps = existing_items.select("item_key", "last_seen_in_logs_utc").toDF(
        *join_keys
    )
    new_timestamps = new_versions.select("item_key", "valid_from_utc").toDF(*join_keys)
    ties = materialize(
        with_keys_in(latest_timestamps, new_timestamps, join_keys), "ties"
    )
    if not ties.isEmpty():
        prior_logs = staging.filter_valid_item_logs(
            replace(shop.landing, landed_before=landed_from).read("item_logs_raw")
        )
        versions = versions.unionByName(
            dimensions.parse_item_versions(
                lookup_join(prior_logs, ties, join_keys, "left_semi")
            )
        )
    catalog.merge(dimensions.items(versions), key)


def upsert_promotions(
    shop: Shop, warehouse: Warehouse, name: str, landed_from: datetime
) -> None:
    """Recompute and upsert promotion windows with rows landed since `landed_from` or a stale current flag."""
    table = warehouse.table(name)
    key = TABLES[name].key
    if not table.exists():
        table.overwrite(shop.dim_promo)
        return
    key_cols = ["item_key", "promo_start_date", "promo_end_date"]
    existing = table.read().selectExpr(
        "item_key", "date(promo_start_utc)", "date(promo_end_utc)", "is_current_promo"
    )
    status_changed = existing.toDF(*key_cols, "was_current").filter(
        f"was_current != ({dimensions.is_promo_active(shop.clock)})"
    )
    new_rows = replace(shop.landing, landed_from=landed_from).read("promos_raw")
    changed_keys = materialize(
        new_rows.select(key_cols).union(status_changed.select(key_cols)).distinct(),
        "windows",
    )
    affected_rows = lookup_join(
        shop.landing.read("promos_raw"), changed_keys, key_cols, "left_semi"
    )
    table.merge(
        dimensions.build_promotions(staging.stage_promos(affected_rows), shop.clock),
        key,
    )


def dim_item_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Load the catalog at `first_load`, then upsert newly logged items. The result matches a full rebuild."""
    return replay(
        spark,
        source,
        target,
        first_load,
        "dim_item",
        partial(upsert_items, landed_from=first_load),
    )


def dim_promo_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_load: datetime = defaults.INITIAL_LOAD_TIME,
) -> DataFrame:
    """Load the promotions at `first_load`, then run an upsert that also updates discounts and current flags."""
    return replay(
        spark,
        source,
        target,
        first_load,
        "dim_promo",
        partial(upsert_promotions, landed_from=first_load),
    )


def _catalog_to_versions(items: DataFrame) -> DataFrame:
    """Reconstruct up to two versions that reproduce each catalog row: its latest, and the one that set its price."""
    versions_expr = """inline(array(
        struct(last_seen_in_logs_utc AS valid_from_utc, NULL AS price_including_vat),
        struct(price_effective_from_utc AS valid_from_utc, current_price_including_vat AS price_including_vat)))"""
    versions = items.selectExpr(
        "item_key",
        "brand_name",
        "category",
        "item_name_en",
        "weight_in_grams",
        versions_expr,
    )
    return versions.filter("valid_from_utc IS NOT NULL")
