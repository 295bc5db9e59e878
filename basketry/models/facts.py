"""Transformations for the order fact, the order-item fact, and the sales rows that feed the marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from basketry.functions.documents import basket_lines
from basketry.functions.times import cast_to_date
from basketry.models.offers import ON_PROMO
from basketry.operators.coverage import join_covering_interval
from basketry.operators.joins import size_aware_lookup_join, sparse_lookup_join
from basketry.sources.scratch import materialize

ORDER_TIME = "time_order_received_utc"

_SKEW_SAMPLE_FRACTION = 0.01
_LINES_EXPR = basket_lines("item_basket_description")
_HEADER_MAPPING = {
    "purchase_key": "purchase_key",
    ORDER_TIME: ORDER_TIME,
    "time_order_received_date": cast_to_date(ORDER_TIME),
    "customer_key": "customer_key",
    "delivery_distance_meters": "delivery_distance_line_meters",
    "service_fee": "service_fee",
    "courier_base_fee": "courier_base_fee",
    "total_basket_value": "total_basket_value",
}
_HEADER_COLUMNS = [f"{source} AS {name}" for name, source in _HEADER_MAPPING.items()]
_BASKET_TOTALS = {
    "total_items_in_basket": "aggregate(lines.quantity, 0L, (total, n) -> total + n)",
    "items_in_basket": "array_join(sort_array(array_distinct(lines.item_key)), ',')",
}
_ORDER_DATE_EXPR = f"{cast_to_date(ORDER_TIME)} AS order_date"
_SALE_COLUMNS = (
    "purchase_key",
    "customer_key",
    ORDER_TIME,
    "order_date",
    "is_promo_order",
    "item_key",
    "item_name_en",
    "category",
    "quantity",
    "item_price_at_purchase",
    "quantity * item_price_at_purchase AS revenue",
    "was_on_promo",
    "discount_in_percentage",
)


def order_headers(orders: DataFrame) -> DataFrame:
    """Select the order fact columns that require no basket parsing or joins."""
    return orders.selectExpr(*_HEADER_COLUMNS)


def with_parsed_baskets(orders: DataFrame) -> DataFrame:
    """Replace the raw basket text with parsed `lines`. The functions below accept either form."""
    return orders.selectExpr(
        "* EXCEPT (item_basket_description)", f"{_LINES_EXPR} AS lines"
    )


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Return one row per basket line. An item listed twice yields two rows; a malformed basket yields none."""
    return orders.selectExpr("*", f"inline({_get_lines_expr(orders)})").drop(
        "item_basket_description", "lines"
    )


def lines_per_item(orders: DataFrame) -> DataFrame:
    """Estimate each item's order line `count` from a sample, which is enough to detect hot join keys."""
    sampled_lines = explode_order_lines(orders.sample(_SKEW_SAMPLE_FRACTION, seed=0))
    return sampled_lines.groupBy("item_key").agg(
        (count("*") / _SKEW_SAMPLE_FRACTION).alias("count")
    )


def orders_with_baskets(orders: DataFrame, promo_periods: DataFrame) -> DataFrame:
    """Return order headers with basket totals and a flag for any item ordered during its `promo_periods`.

    Promo orders are identified from their keys and items alone, to avoid shuffling the other orders.
    """
    # Wrap the key in a struct to make the join null-safe.
    order_ref_expr = "struct(purchase_key) AS order_reference"
    promo_lines = join_covering_interval(
        explode_order_lines(orders),
        materialize(promo_periods, "promoted"),
        "item_key",
        ORDER_TIME,
        "left_semi",
    )
    promo_orders = materialize(
        promo_lines.selectExpr(order_ref_expr, "true AS is_promoted").distinct(),
        "promo-orders",
    )
    return (
        sparse_lookup_join(
            orders.selectExpr("*", order_ref_expr), promo_orders, ["order_reference"]
        )
        .selectExpr(
            *_HEADER_COLUMNS, f"{_get_lines_expr(orders)} AS lines", "is_promoted"
        )
        .selectExpr(
            *_HEADER_MAPPING,
            *(
                f"IF(size(lines) > 0, {total_expr}, NULL) AS {name}"
                for name, total_expr in _BASKET_TOTALS.items()
            ),
            "is_promoted IS NOT NULL AS is_promo_order",
        )
    )


def build_order_fact(enriched_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the order fact by adding a returning-customer flag to the output of `orders_with_baskets`.

    The lookup holds only one-time customers' orders, keyed by customer and order time. This keeps
    it small and distributes a shared guest account's orders across all tasks, avoiding skew.
    """
    one_time_orders = customers.filter("NOT is_returning_customer").selectExpr(
        "customer_key", f"first_purchase_date AS {ORDER_TIME}", "true AS is_only_order"
    )
    leading_columns = (
        "purchase_key",
        ORDER_TIME,
        "time_order_received_date",
        "customer_key",
    )
    flagged_orders = sparse_lookup_join(
        enriched_orders,
        materialize(one_time_orders, "only-orders"),
        ["customer_key", ORDER_TIME],
    )
    return flagged_orders.selectExpr(
        *leading_columns,
        "IF(customer_key IS NULL, NULL, is_only_order IS NULL) AS is_returning_customer",
        f"* EXCEPT ({', '.join(leading_columns)}, is_only_order)",
    )


def explode_discounts(lines_with_offers: DataFrame) -> DataFrame:
    """Return one row per priced line and distinct active discount. A line with no discount keeps one row."""
    return lines_with_offers.filter("price IS NOT NULL").selectExpr(
        "*",
        "price AS item_price_at_purchase",
        f"{ON_PROMO} AS was_on_promo",
        "explode_outer(discounts.discount_in_percentage) AS discount_in_percentage",
    )


def build_item_fact(sales_lines: DataFrame) -> DataFrame:
    """Build the order-item fact from sales rows or the output of `explode_discounts`."""
    return sales_lines.selectExpr(
        "concat(purchase_key, '_', item_key) AS purchase_item_key",
        "purchase_key",
        ORDER_TIME,
        "item_key",
        "quantity",
        "item_price_at_purchase",
        "was_on_promo",
        "discount_in_percentage",
    )


def sales_from_lines(lines_with_offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Build sales rows directly from order lines, without building either fact table.

    The order's promotion flag is computed before dropping unpriced lines, because they count towards it.
    """
    flagged_lines = lines_with_offers.selectExpr(
        "*",
        "latest_listing.*",
        _ORDER_DATE_EXPR,
        f"bool_or({ON_PROMO}) OVER (PARTITION BY purchase_key) AS is_promo_order",
    )
    return explode_discounts(flagged_lines).selectExpr(*_SALE_COLUMNS, *extra_columns)


def sales_from_facts(
    item_fact: DataFrame, order_fact: DataFrame, item_dim: DataFrame
) -> DataFrame:
    """Build sales rows from stored tables, dropping item fact rows with no matching order or item."""
    listings = item_dim.select("item_key", "item_name_en", "category")
    enriched_lines = size_aware_lookup_join(
        item_fact, listings, "item_key", spread_by="purchase_key", how="inner"
    )
    orders = order_fact.select("purchase_key", "customer_key", "is_promo_order")
    return (
        enriched_lines.join(orders.hint("merge"), "purchase_key")
        .selectExpr("*", _ORDER_DATE_EXPR)
        .selectExpr(*_SALE_COLUMNS)
    )


def _get_lines_expr(orders: DataFrame) -> str:
    return "lines" if "lines" in orders.columns else _LINES_EXPR
