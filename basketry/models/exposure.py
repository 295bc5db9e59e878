"""Exposure and sales per item and promotion phase.

Exposure is measured in orders received by the shop, which controls for growth, weekday effects and closures.
An item counts as on sale from the date of its first price, whether or not it sells. Measuring from the
first sale to the last would overstate the sales rate of slow-moving items.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, trunc

from basketry.functions.times import cast_to_date, literal, in_date_range
from basketry.models.dimensions import UNKNOWN_BRAND
from basketry.models.facts import ORDER_TIME
from basketry.models.offers import find_promoted_periods
from basketry.models.shop import Shop
from basketry.operators.coverage import find_covered_intervals
from basketry.operators.joins import salted_lookup_join
from basketry.sources.scratch import materialize_all

# In order of precedence: on promotion, post-promotion, rival item on promotion, and baseline.
PHASES = ("promo", "later", "rival", "normal")

_EXPOSURE_MEASURES = {
    "days": "least(orders, 1)",
    "orders": "orders",
    "even_orders": "IF(unix_date(day) % 2 = 0, orders, 0)",
}
_STATE_FLAGS = ("on_sale", *PHASES[:-1])


def build_item_phases(
    shop: Shop,
    start: date | None,
    end: date | None,
    post_promo_days: int = 0,
    rivals: bool = False,
) -> DataFrame:
    """Aggregate exposure and sales by item_key, quarter and `phase`, and attach each item's latest category.

    days, orders  number of days with orders that the item spent in the phase, and the shop's orders on those days
    units         units sold, from priced lines with a positive quantity; `squares` sums the squared quantities
    even_*        orders and units on even-numbered epoch days

    Rivals are other items with the same known brand and category. Everything is computed in a single sweep
    over the days on which an item has a sale or state change, so days without events add no cost.
    """
    shop = shop.with_shared_sources()
    day = F.expr(f"{cast_to_date(ORDER_TIME)} AS day")
    date_filter = in_date_range(cast_to_date(ORDER_TIME), start, end)
    daily_orders = (
        shop.order_headers.filter(date_filter)
        .groupBy(day)
        .agg(count("*").alias("orders"))
    )
    items, calendar = materialize_all(
        items=_get_priced_items(shop), calendar=_build_calendar(daily_orders)
    )
    open_quarters_expr = "collect_set(IF(is_open, trunc(day, 'QUARTER'), NULL))"
    min_day, max_day, quarters = calendar.selectExpr(
        "min(day)", "max(day)", open_quarters_expr
    ).first()

    def to_events(
        intervals: DataFrame,
        phase: str,
        start_col: str = "run_start",
        extra_days: int = 0,
    ) -> DataFrame:
        deltas = f"stack(2, {cast_to_date(start_col)}, 1, {cast_to_date('run_end')} + {extra_days}, -1) AS (day, {phase})"
        return intervals.selectExpr("item_key", deltas)

    promo_periods = find_promoted_periods(shop.landed_promos)
    groups = items.filter(lit(rivals) & col("brand_range").isNotNull()).select(
        "item_key", "brand_range"
    )
    group_promos = find_covered_intervals(
        promo_periods.join(groups, "item_key"), "brand_range", "run_start", "run_end"
    )
    boundaries = ", ".join(
        [
            "first_day",
            *(f"greatest(first_day, {literal(quarter)})" for quarter in quarters),
        ]
    )
    sales = shop.priced_lines.filter(f"quantity > 0 AND {date_filter}")
    events = sales.select(
        "item_key",
        day,
        col("quantity").alias("units"),
        F.pow("quantity", 2).alias("squares"),
    )
    for state_changes in (
        items.selectExpr(
            "item_key", f"explode(array({boundaries})) AS day", "1 AS on_sale"
        ),
        to_events(promo_periods, "promo"),
        to_events(
            promo_periods, "later", start_col="run_end", extra_days=post_promo_days
        ),
        to_events(
            salted_lookup_join(
                groups, group_promos, "brand_range", spread_by="item_key", how="inner"
            ),
            "rival",
        ),
    ):
        events = events.unionByName(state_changes, allowMissingColumns=True)

    clamped_day = F.expr(
        f"least(greatest(day, {literal(min_day or date.min)}), {literal(max_day or date.min)}) AS day"
    )
    window = "OVER (PARTITION BY item_key ORDER BY day)"
    phase_cases = " ".join(
        f"WHEN sum({name}) {window} > 0 THEN '{name}'" for name in PHASES[:-1]
    )
    return (
        events.groupBy("item_key", clamped_day)
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("units", "squares", *_STATE_FLAGS)
            )
        )
        .join(broadcast(calendar), "day")
        .selectExpr(
            "*",
            f"IF(sum(on_sale) {window} > 0, CASE {phase_cases} ELSE 'normal' END, NULL) AS phase",
            *(
                f"lead({name}_before) {window} - {name}_before AS {name}"
                for name in _EXPOSURE_MEASURES
            ),
            "IF(unix_date(day) % 2 = 0, units, 0) AS even_units",
        )
        .groupBy("item_key", trunc("day", "QUARTER").alias("quarter"), "phase")
        .agg(
            *(
                F.expr(f"sum(coalesce({name}, {name}_left)) AS {name}")
                for name in _EXPOSURE_MEASURES
            ),
            *(F.sum(name).alias(name) for name in ("units", "even_units", "squares")),
        )
        .filter("phase IS NOT NULL AND days > 0")
        .join(items.select("item_key", "category"), "item_key")
    )


def _get_priced_items(shop: Shop) -> DataFrame:
    prices_by_item = shop.landed_versions.filter("price_including_vat > 0").groupBy(
        "item_key"
    )
    has_brand_and_category = f"category IS NOT NULL AND brand_name != '{UNKNOWN_BRAND}'"
    brand_range = f"IF({has_brand_and_category}, array(brand_name, category), NULL) AS brand_range"
    catalog = shop.dim_item.selectExpr("item_key", "category", brand_range)
    return prices_by_item.agg(
        F.expr(f"min({cast_to_date('valid_from_utc')}) AS first_day")
    ).join(catalog, "item_key")


def _build_calendar(daily_orders: DataFrame) -> DataFrame:
    """Build a date spine with the cumulative exposure before each day and the remaining exposure from that day on.

    The spine runs from the first order date through the day after the last. Having one row per calendar day
    bounds the size of both the unpartitioned window and the broadcast.
    """
    window = "OVER (ORDER BY day)"
    elapsed = {
        name: f"sum({expr}) {window} - {expr}"
        for name, expr in _EXPOSURE_MEASURES.items()
    }
    sentinel_df = daily_orders.selectExpr("max(day) + 1 AS day", "0L AS orders").filter(
        "day IS NOT NULL"
    )
    return (
        daily_orders.union(sentinel_df)
        .selectExpr(
            "*",
            f"coalesce(lag(day) {window} + 1, day) AS since",
            *(f"{elapsed[name]} AS {name}_before" for name in _EXPOSURE_MEASURES),
            *(
                f"sum({expr}) OVER () - ({elapsed[name]}) AS {name}_left"
                for name, expr in _EXPOSURE_MEASURES.items()
            ),
        )
        .selectExpr(
            "* EXCEPT (day)", "day AS next_open", "explode(sequence(since, day)) AS day"
        )
        .selectExpr(
            "* EXCEPT (orders, since, next_open)",
            "day = next_open AND orders > 0 AS is_open",
        )
    )
