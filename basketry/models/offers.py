"""The offer timeline: every item's price, listing and promotions over time.

Prices, listings and promotions are combined on the catalog side, so enriching the much larger
order lines dataset with all three takes one join and at most one shuffle.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketry.functions.times import literal
from basketry.models.dimensions import VERSION_ORDER
from basketry.operators.coverage import find_covered_intervals, compute_active_labels
from basketry.operators.timeline import Timeline, build_timeline

# SQL expressions for whether an offer has active `discounts`, and its highest parseable discount (null if none).
ON_PROMO = "coalesce(size(discounts), 0) > 0"
BEST_DISCOUNT = "array_max(discounts.discount_in_percentage)"


def build_offer_timeline(
    versions: DataFrame,
    promos: DataFrame | None = None,
    since: date | None = None,
    item_logs: DataFrame | None = None,
    with_listings: bool = True,
) -> Timeline:
    """Build a timeline keyed by item_key with these values:

    price           the latest positive price, carried forward over null, zero and negative prices
    listing         category and item_name_en of the version valid at that time; requires `with_listings`
    latest_listing  the same fields from the item's latest version
    discounts       one (discount_in_percentage, windows) element per distinct active discount,
                    where `windows` counts the `promos` rows that offer it; requires `promos`

    If `since` is set, the timeline is valid only from that date, and each item's earlier versions collapse
    into one event. `item_logs` can supply the versions' item keys from a cheaper source than `versions`.
    """
    start_literal = literal(datetime.combine(since or date.min, time.min))
    event_columns = [
        "IF(price_including_vat > 0, struct(valid_from_utc, price_including_vat), NULL) AS priced"
    ]
    value_exprs = {"price": "max(priced).price_including_vat"}
    if with_listings:
        event_columns.append(
            f"struct({', '.join(VERSION_ORDER)}, struct(category, item_name_en) AS listing) AS version"
        )
        value_exprs["listing"] = "max(version).listing"
    events = versions.selectExpr(
        "item_key",
        f"greatest(valid_from_utc, {start_literal}) AS valid_from",
        *event_columns,
    )
    event_keys = (versions if item_logs is None else item_logs).select("item_key")
    if promos is not None:
        promos = promos.withColumn(
            "promo_start_utc", expr(f"greatest(promo_start_utc, {start_literal})")
        )
        discount_events = compute_active_labels(
            promos,
            "item_key",
            "promo_start_utc",
            "promo_end_utc",
            "discount_in_percentage",
        )
        events = events.unionByName(
            discount_events.withColumnRenamed("edge", "valid_from"),
            allowMissingColumns=True,
        )
        value_exprs["discounts"] = "max(in_force)"
        event_keys = event_keys.union(
            promos.selectExpr("explode(array(item_key, item_key))")
        )
    return build_timeline(
        events,
        "item_key",
        value_exprs,
        ["listing"] if with_listings else [],
        event_keys,
    )


def find_promoted_periods(promos: DataFrame, at_least: int = 1) -> DataFrame:
    """Return the non-overlapping periods in which an item has `at_least` or more active promotions."""
    return find_covered_intervals(
        promos, "item_key", "promo_start_utc", "promo_end_utc", at_least
    )
