"""Shared orchestration for whole-warehouse loads: staging, dependency ordering and run tracking."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from basketry.models.shop import Shop
from basketry.plans.staging import VIEWS, stage
from basketry.plans.warehouse import Run, Warehouse
from basketry.session import run_concurrently

MARTS = ("rep_category_performance", "rep_item_performance")

# Tables depend only on earlier load stages, so tables in the same stage are loaded concurrently.
LOAD_STAGES = (
    ("dim_customer", "dim_item_history", "dim_promo"),
    ("dim_item", "fct_purchases", "fct_purchases_items"),
    MARTS,
)

TableLoad = Callable[[Shop, Warehouse, str], None]


def load_in_stages(
    run: Run,
    warehouse: Warehouse,
    load_table: TableLoad,
    marts_since: date | None = None,
) -> None:
    """Stage the sources and call `load_table` for each table in dependency order, using stored upstream tables.

    A full build overwrites the quarantine; other runs add to it. The facts are joined once for both
    marts, from `marts_since` onwards.
    """
    warehouse.record_run(run)
    staging_jobs = [
        partial(stage, run.landing, warehouse, view, incremental=run.build is None)
        for view in VIEWS
    ]
    loaded_tables: list[str] = []
    with run.landing.sized_shuffles():
        for table_names in LOAD_STAGES:
            shop = Shop(run.landing, run.clock, stored=warehouse.tables(loaded_tables))
            if table_names == MARTS:
                shop = replace(shop, since=marts_since).with_shared_sales()
            table_jobs = [
                partial(load_table, shop, warehouse, name) for name in table_names
            ]
            run_concurrently(
                warehouse.spark,
                table_jobs if loaded_tables else table_jobs + staging_jobs,
            )
            loaded_tables += table_names
    warehouse.record_run(replace(run, finished=True))
