-- Rounding is done in whole numbers throughout: (2n / d + its sign) / 2, cut off, takes halves away from zero.
WITH days AS (
    SELECT order_date, category, sum(revenue) AS revenue, sum(quantity)::BIGINT AS units_sold,
        count(DISTINCT purchase_key) AS orders, count(DISTINCT item_key) AS distinct_items_sold,
        sum(quantity * is_promo_order::INT)::BIGINT AS promo_units_sold,
        count(DISTINCT purchase_key) FILTER (is_promo_order) AS promo_orders
    FROM sales_rows
    GROUP BY ALL
)
SELECT category || strftime(order_date, '_%Y%m%d') AS category_date_key, *,
    ((2000 * revenue)::HUGEINT // nullif(units_sold, 0) + sign(revenue) * sign(units_sold)) // 2 * 0.001
        AS avg_unit_price,
    (2000 * promo_units_sold // nullif(units_sold, 0) + sign(promo_units_sold) * sign(units_sold)) // 2 * 0.001
        AS promo_unit_share,
    (2000 * promo_orders // orders + 1) // 2 * 0.001 AS promo_order_share
FROM days
