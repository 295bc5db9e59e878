"""Catalog history reports: point-in-time lookups, monthly snapshots and price changes."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketry import defaults
from basketry.functions.exact import exact_divide, cast_decimals_to_double
from basketry.functions.times import literal
from basketry.models.dimensions import VERSION_ORDER
from basketry.models.offers import BEST_DISCOUNT, ON_PROMO
from basketry.operators.sequences import with_global_row_number, with_previous
from basketry.plans.warehouse import open_shop

MID_YEAR_MIDNIGHT = datetime.combine(defaults.MID_YEAR, time.min)


def history_point_lookup(
    spark: SparkSession,
    source: str,
    item_key: str = defaults.TRACED_ITEM_KEY,
    as_of: datetime = MID_YEAR_MIDNIGHT,
) -> DataFrame:
    """Return an item's numbered versions, flagging the one that was valid at `as_of`."""
    history = open_shop(spark, source).dim_item_history.filter(
        col("item_key") == item_key
    )
    return cast_decimals_to_double(
        with_global_row_number(history, VERSION_ORDER, "version_no").selectExpr(
            "version_no",
            "log_item_id",
            "valid_from_utc",
            "valid_to_utc",
            "price_including_vat",
            f"valid_from_utc <= {literal(as_of)} AND (valid_to_utc > {literal(as_of)}) IS NOT FALSE"
            " AS valid_at_instant",
        )
    )


def catalog_monthly_snapshots(
    spark: SparkSession,
    source: str,
    first_month: date = defaults.YEAR_START,
    months: int = 12,
) -> DataFrame:
    """Return every item's listing, price and best discount at the start of each month."""
    month_starts = f"transform(sequence(0, {months - 1}), n -> add_months({literal(first_month)}, n))"
    in_valid_range = "day -> valid_from <= day AND day < valid_to"
    return cast_decimals_to_double(
        open_shop(spark, source)
        .offers.intervals.filter("listing IS NOT NULL")
        .selectExpr(
            f"explode(filter({month_starts}, {in_valid_range})) AS snapshot_date",
            "item_key",
            "listing.category",
            "listing.item_name_en",
            "price AS price_including_vat",
            f"{ON_PROMO} AS on_promo",
            f"{BEST_DISCOUNT} AS discount_in_percentage",
        )
    )


def price_change_events(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's price changes, ignoring missing, zero, negative and unchanged prices."""
    prices = (
        open_shop(spark, source)
        .landed_versions.groupBy("item_key", "valid_from_utc")
        .agg(F.max("price_including_vat").alias("price"))
        .filter("price > 0")
    )
    window_columns = ("item_key", "valid_from_utc")
    change_points = with_previous(prices, *window_columns, "price", "previous").filter(
        "NOT price <=> previous"
    )
    changes = with_previous(
        change_points, *window_columns, "struct(price, valid_from_utc)", "old"
    )
    return cast_decimals_to_double(
        changes.filter("old IS NOT NULL").selectExpr(
            "item_key",
            "valid_from_utc AS changed_at_utc",
            "old.price AS old_price",
            "price AS new_price",
            "old.valid_from_utc AS old_price_since_utc",
            f"{exact_divide('price - old.price', 'old.price', 4)} AS change_rate",
        )
    )
