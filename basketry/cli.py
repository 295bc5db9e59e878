"""Build, load, test and query a retail warehouse."""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from basketry import affinity, learning, quality, reports
from basketry.models.offers import find_promoted_periods
from basketry.plans.build import build_warehouse
from basketry.plans.corrections import purchase_schema_sync, purchase_upsert
from basketry.plans.incremental import load_warehouse
from basketry.plans.ingest import load_exports
from basketry.plans.repairs import LOOKBACK_DAYS, repair_warehouse
from basketry.plans.restatement import apply_corrections
from basketry.plans.warehouse import Warehouse, open_shop
from basketry.quality import suites
from basketry.reports.periods import Period
from basketry.session import start_session
from basketry.sources.exports import read_export_stream, read_export_lines
from basketry.sources.raw import Landing, read_landing_stream, with_log_positions
from basketry.sources.scratch import materialize
from basketry.streaming import catalog, exports, orders, sales
from basketry.streaming.follower import Follower

STREAMS = (
    orders.ORDER_FACT,
    orders.CUSTOMERS,
    orders.CATEGORY_DAYS,
    orders.ORDER_HOURS,
    catalog.CATALOG,
    sales.ITEM_FACT,
    exports.EXPORTED_ORDERS,
)

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketry").setLevel(logging.INFO)
    return options.command(options) or 0


def discover_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all reports, audits and models by name: the public functions that take `(spark, source)`."""
    modules = [
        importlib.import_module(module.name)
        for package in (reports, quality, affinity, learning)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="basketry", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *folder_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    build = add_command("build", _build, "landing", "warehouse")
    build.add_argument(
        "--resume",
        action="store_true",
        help="finish a build that stopped, with that build's clock",
    )
    load = add_command("load", _load, "landing", "warehouse")
    repair = add_command("repair", _repair, "landing", "warehouse")
    repair.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    for subparser in (build, load, repair):
        subparser.add_argument(
            "--clock",
            type=datetime.fromisoformat,
            default=_utc_now(),
            help="UTC; the default is now",
        )
    correct = add_command("correct", _correct, "landing", "warehouse")
    correct.add_argument(
        "--sync-columns",
        action="store_true",
        help="let the stored orders take on the feed's layout",
    )
    add_command("restate", _restate, "landing", "warehouse")
    add_command("unused", _unused, "warehouse")
    add_command("ingest", _ingest, "exports", "warehouse")
    add_command("test", _test, "source")
    add_command("list", _list)
    run = add_command("run", _run, "source")
    run.add_argument("analysis", choices=discover_analyses(), metavar="ANALYSIS")
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder as Parquet",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as `list` shows",
    )
    follow = add_command("follow", _follow, "inbox", "warehouse")
    follow.add_argument("table", choices=STREAMS)
    follow.add_argument(
        "--source",
        metavar="FOLDER",
        help="for prices and promotions; the default is the warehouse",
    )
    follow.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    return parser


def _build(options: Namespace) -> None:
    """Build every table from scratch."""
    landing, warehouse = _open_storage(options)
    build_warehouse(landing, warehouse, options.clock, options.resume)
    warehouse.summary().show(truncate=False)


def _load(options: Namespace) -> None:
    """Incrementally load rows that are newer than the stored watermarks or have a new key."""
    load_warehouse(*_open_storage(options), options.clock)


def _repair(options: Namespace) -> None:
    """Load new and late-arriving data and update the affected rows."""
    repair_warehouse(*_open_storage(options), options.clock, options.lookback_days)


def _correct(options: Namespace) -> None:
    """Load new orders and merge the correction feed into the stored orders."""
    merge = purchase_schema_sync if options.sync_columns else purchase_upsert
    merge(_get_or_create_session(), options.landing, options.warehouse)


def _restate(options: Namespace) -> None:
    """Apply the correction feed to the customers, facts and marts of a built warehouse."""
    landing, warehouse = _open_storage(options)
    apply_corrections(landing.read("purchase_updates_raw"), warehouse)


def _unused(options: Namespace) -> None:
    """List data folders that no table references. They are safe to delete while no load is running."""
    for folder in Warehouse(
        _get_or_create_session(), options.warehouse
    ).unused_folders():
        print(folder)


def _ingest(options: Namespace) -> None:
    """Load the order export files that have not been loaded yet."""
    spark = _get_or_create_session()
    load_exports(
        read_export_lines(spark, options.exports), Warehouse(spark, options.warehouse)
    )


def _test(options: Namespace) -> int:
    """Run all data tests, show the failures, and exit with 1 if there are any."""
    test_suites = (
        suites.data_tests_staging,
        suites.data_tests_core,
        suites.data_tests_reporting,
    )
    results = reduce(
        DataFrame.union,
        (suite(_get_or_create_session(), options.source) for suite in test_suites),
    )
    results.filter("NOT passed").orderBy("dataset", "column_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return 0 if suites.all_passed(results) else 1


def _list(options: Namespace) -> None:
    """List the reports, audits and models with their parameters."""
    for name, analysis in sorted(discover_analyses().items()):
        print(f"{name:34}{inspect.getdoc(analysis).splitlines()[0]}")
        if parameters := _get_parameters(analysis):
            print(f"{'':34}--set {', '.join(parameters)}")


def _run(options: Namespace) -> None:
    """Run a report, audit or model on a warehouse or on a folder of landing tables."""
    analysis = discover_analyses()[options.analysis]
    kwargs = dict(_parse_argument(analysis, setting) for setting in options.set)
    result = analysis(_get_or_create_session(), options.source, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _follow(options: Namespace) -> None:
    """Stream files from a folder into a live table. The item fact expects one subfolder per landing table."""
    spark = _get_or_create_session()
    runner = Follower(Warehouse(spark, options.warehouse), options.interval)
    shop = open_shop(spark, options.source or options.warehouse)
    order_log = read_landing_stream(spark, options.inbox, "purchase_logs_raw")
    match options.table:
        case orders.ORDER_FACT:
            promo_periods = materialize(
                find_promoted_periods(shop.landed_promos), "promoted"
            )
            query = orders.stream_order_fact(order_log, runner, promo_periods)
        case orders.CUSTOMERS:
            query = orders.stream_customers(order_log, runner)
        case orders.CATEGORY_DAYS:
            query = orders.stream_daily_category_sales(
                with_log_positions(order_log), runner, shop.offers
            )
        case orders.ORDER_HOURS:
            query = orders.stream_hourly_orders(order_log, runner)
        case catalog.CATALOG:
            query = catalog.stream_catalog(
                read_landing_stream(spark, options.inbox, "item_logs_raw"), runner
            )
        case sales.ITEM_FACT:
            streams = (
                read_landing_stream(spark, f"{options.inbox}/{table}", table)
                for table in sales.SOURCES
            )
            query = sales.stream_item_fact(*streams, runner)
        case _:
            query = exports.follow_exports(
                read_export_stream(spark, options.inbox), runner, options.inbox
            )
    query.awaitTermination()


def _get_parameters(analysis: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(analysis).parameters.items())[2:])


def _parse_argument(analysis: Callable, setting: str) -> tuple[str, object]:
    """Parse NAME=VALUE using the parameter's type annotation. Periods are comma-separated name:start:end values."""
    parsers = {
        int: int,
        float: float,
        date: date.fromisoformat,
        date | None: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: lambda hours: timedelta(hours=float(hours)),
        Sequence[Period]: lambda specs: [
            _parse_period(*spec.split(":")) for spec in specs.split(",")
        ],
    }
    name, _, value = setting.partition("=")
    parameters = _get_parameters(analysis)
    if name not in parameters:
        raise SystemExit(
            f"{analysis.__name__} has no parameter {name!r}; it has: {', '.join(parameters) or 'none'}"
        )
    try:
        return name, parsers.get(parameters[name].annotation, str)(value)
    except ValueError as error:
        raise SystemExit(f"Cannot read {setting}: {error}") from error


def _parse_period(name: str, *bounds: str) -> Period:
    return Period(
        name, *(date.fromisoformat(bound) if bound else None for bound in bounds)
    )


def _open_storage(options: Namespace) -> tuple[Landing, Warehouse]:
    """Open the landing zone and warehouse.

    Rows that land during a run are deferred to the next one, so all tables read a consistent snapshot.
    """
    spark = _get_or_create_session()
    return Landing(spark, options.landing, landed_before=_utc_now()), Warehouse(
        spark, options.warehouse
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()
