"""All datasets of one shop, each derived from the landing tables unless a stored copy is at hand."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import cached_property, wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketry import defaults
from basketry.models import dimensions, facts, marts, staging
from basketry.models.facts import ORDER_TIME
from basketry.models.offers import build_offer_timeline, find_promoted_periods
from basketry.operators.joins import compact_join_key
from basketry.operators.timeline import Timeline
from basketry.sources.raw import Landing
from basketry.sources.scratch import materialize, materialize_all
from basketry.sources.table import Table


def _storable(derive: Callable[["Shop"], DataFrame]) -> cached_property:
    """A dataset that is derived only if the shop has neither computed nor stored it."""
    name = derive.__name__

    @wraps(derive)
    def dataset(shop: "Shop") -> DataFrame:
        if name in shop.computed:
            return shop.computed[name]
        table = shop.stored.get(name)
        return (
            derive(shop)
            if table is None
            else table.read(shop.since if table.dated_by else None)
        )

    return cached_property(dataset)


@dataclass(frozen=True)
class Shop:
    """Wires the models together. A job pays only for the datasets it touches.

    With `since`, the item history, the facts and the marts cover only the days from then on, which
    is all an incremental load needs. Customers and prices always come from the whole logs.
    """

    landing: Landing
    clock: datetime = defaults.AS_OF_TIME
    since: date | None = None
    stored: Mapping[str, Table] = field(default_factory=dict)
    computed: Mapping[str, DataFrame] = field(default_factory=dict)
    needs_order_keys: bool = True

    def dataset(self, name: str) -> DataFrame:
        """A landing table or a warehouse table by its name."""
        return self.landing.read(name) if name.endswith("_raw") else getattr(self, name)

    def computed_once(self, *names: str) -> "Shop":
        """The same shop with some datasets written to scratch space, for a job that reads them repeatedly."""
        written = materialize_all(**{name: self.dataset(name) for name in names})
        return replace(self, computed={**self.computed, **dict(zip(names, written))})

    def with_shared_sales(self) -> "Shop":
        """The same shop, for a job that reads both marts: unless they are stored, sales are added up once."""
        return (
            self
            if "rep_item_performance" in self.stored
            else self.computed_once("daily_totals")
        )

    def with_shared_sources(self) -> "Shop":
        """The same shop, for a job that derives many tables: each landing table is staged and parsed once."""
        return (
            self
            if self.stored
            else self.computed_once("parsed_orders", "versions", "dim_promo")
        )

    def with_anonymous_orders(self) -> "Shop":
        """The same shop, for a job that tells orders apart but never names one.

        An order's position in a large log then stands in for its key. Unlike a key, it compresses to a few bytes.
        """
        return replace(self, needs_order_keys=False)

    def offers_under(
        self, promos: DataFrame | None, with_listings: bool = True
    ) -> Timeline:
        """Every item's price and listing over time, with the discounts of the given promotions."""
        logged = (
            None
            if self._holds("dim_item_history", "versions")
            else self.landing.read("item_logs_raw")
        )
        return build_offer_timeline(
            self.landed_versions, promos, self.since, logged, with_listings
        )

    @cached_property
    def orders(self) -> DataFrame:
        if self._holds("parsed_orders"):
            return self.parsed_orders
        orders = staging.stage_orders(self._landed_orders())
        if "log_position" in orders.columns and not self.needs_order_keys:
            orders = orders.withColumn("purchase_key", col("log_position"))
        return orders.drop("log_position")

    @_storable
    def parsed_orders(self) -> DataFrame:
        return facts.with_parsed_baskets(self.orders)

    @cached_property
    def order_headers(self) -> DataFrame:
        """Orders with their day, customer, distance and amounts."""
        return (
            self.fct_purchases
            if "fct_purchases" in self.stored
            else facts.order_headers(self.orders)
        )

    @cached_property
    def orders_with_baskets(self) -> DataFrame:
        """Order headers with their basket totals and promotion flag."""
        if "fct_purchases" in self.stored:
            return self.fct_purchases
        return facts.orders_with_baskets(
            self.orders, find_promoted_periods(self.landed_promos)
        )

    @_storable
    def versions(self) -> DataFrame:
        """Item versions, each once."""
        if "dim_item_history" in self.stored:
            return self.dim_item_history.drop("valid_to_utc")
        landed = self._recent(
            self.landing.read("item_logs_raw"), "time_log_created_utc"
        )
        return dimensions.parse_item_versions(staging.stage_item_logs(landed))

    @cached_property
    def landed_versions(self) -> DataFrame:
        """All item versions, possibly repeated, which spares a shuffle of the payloads."""
        if "dim_item_history" in self.stored:
            return self.stored["dim_item_history"].read()
        if self._holds("versions"):
            return self.versions
        return dimensions.parse_item_versions(
            staging.filter_valid_item_logs(self.landing.read_spread("item_logs_raw"))
        )

    @cached_property
    def landed_promos(self) -> DataFrame:
        """All promotions, possibly repeated."""
        if self._holds("dim_promo"):
            return self.dim_promo
        return dimensions.build_promotions(
            staging.filter_valid_promos(self.landing.read("promos_raw")), self.clock
        )

    @cached_property
    def offers(self) -> Timeline:
        return self.offers_under(self.landed_promos)

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines, each once."""
        return facts.explode_order_lines(self.orders)

    @cached_property
    def listed_lines(self) -> DataFrame:
        """All order lines with the price and listing at order time, null where there was none."""
        return self._lines_under(self.offers_under(None))

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The order lines that had a price, each once, with their item's latest category."""
        return self.listed_lines.filter("price IS NOT NULL").selectExpr(
            "*", "latest_listing.category"
        )

    @cached_property
    def offered_lines(self) -> DataFrame:
        """Like `listed_lines`, with the discounts in force as well."""
        return self._lines_under(self.offers)

    @cached_property
    def sales(self) -> DataFrame:
        """The rows of the item fact with their order's day, customer and flag and the item's latest listing."""
        if self._stores_sales():
            return facts.sales_from_facts(
                self.fct_purchases_items, self.fct_purchases, self.dim_item
            )
        return facts.sales_from_lines(self.offered_lines)

    @_storable
    def daily_totals(self) -> DataFrame:
        """Once a line is priced, a short code stands in for its item's key and name until the day is added up."""
        shop = self.with_anonymous_orders()
        if self._stores_sales():
            return marts.daily_totals(shop.sales)
        listed = shop.offers.sliced_intervals.select(
            "item_key", "latest_listing.item_name_en"
        )
        names = materialize(listed.distinct(), "item-names")
        code = compact_join_key(names, "item_key")
        sales = facts.sales_from_lines(shop.offered_lines.withColumn("item_key", code))
        return marts.with_item_names(
            marts.daily_totals(sales.drop("item_name_en")), names, code
        )

    @_storable
    def dim_customer(self) -> DataFrame:
        return dimensions.customers(replace(self, since=None).orders)

    @_storable
    def dim_item_history(self) -> DataFrame:
        return dimensions.build_item_history(self.versions)

    @_storable
    def dim_item(self) -> DataFrame:
        return dimensions.items(self.landed_versions)

    @_storable
    def dim_promo(self) -> DataFrame:
        return dimensions.build_promotions(
            staging.stage_promos(self.landing.read("promos_raw")), self.clock
        )

    @_storable
    def fct_purchases(self) -> DataFrame:
        return facts.build_order_fact(self.orders_with_baskets, self.dim_customer)

    @_storable
    def fct_purchases_items(self) -> DataFrame:
        offers = self.offers_under(self.landed_promos, with_listings=False)
        return facts.build_item_fact(facts.explode_discounts(self._lines_under(offers)))

    @_storable
    def rep_category_performance(self) -> DataFrame:
        if self._holds("daily_totals"):
            return marts.category_days(self.daily_totals)
        return marts.category_days(
            marts.daily_totals(self.with_anonymous_orders().sales.drop("item_name_en"))
        )

    @_storable
    def rep_item_performance(self) -> DataFrame:
        return marts.item_days(self.daily_totals)

    def _holds(self, *names: str) -> bool:
        return any(name in self.stored or name in self.computed for name in names)

    def _stores_sales(self) -> bool:
        return {
            "fct_purchases_items",
            "fct_purchases",
            "dim_item",
        } <= self.stored.keys()

    def _landed_orders(self) -> DataFrame:
        return self._recent(self.landing.read_orders(), ORDER_TIME)

    def _lines_under(self, offers: Timeline) -> DataFrame:
        return offers.at(
            self.lines, ORDER_TIME, lambda: facts.lines_per_item(self._landed_orders())
        )

    def _recent(self, rows: DataFrame, time_text: str) -> DataFrame:
        """Readable times sort like their text, so this filter reaches the Parquet scan."""
        return rows.filter(f"{time_text} >= '{self.since}'") if self.since else rows
