SELECT period, period_no::BIGINT AS period_no, orders.*, sales.*
FROM (VALUES
    ('all', 1, DATE '-infinity', DATE 'infinity'),
    ('first_half', 2, DATE '2023-01-01', DATE '2023-07-01'),
    ('second_half', 3, DATE '2023-07-01', DATE '2024-01-01'),
    ('midsummer', 4, DATE '2023-06-19', DATE '2023-07-10'),
    ('next_year', 5, DATE '2024-01-01', DATE '2025-01-01')
) AS periods(period, period_no, since, until),
LATERAL (
    SELECT count(*) AS orders, avg(delivery_distance_meters) AS avg_delivery_distance_m,
        max(delivery_distance_meters) AS max_delivery_distance_m, sum(total_basket_value) AS total_revenue,
        sum(courier_base_fee) AS total_courier_costs
    FROM fct_purchases
    WHERE since <= time_order_received_date AND time_order_received_date < until
) AS orders,
LATERAL (
    SELECT count(DISTINCT item_key) AS distinct_items_sold, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        avg(item_price_at_purchase) AS avg_price,
        coalesce(sum(quantity) FILTER (was_on_promo), 0)::BIGINT AS promo_items_sold
    FROM fct_purchases_items
    WHERE since <= time_order_received_utc::DATE AND time_order_received_utc::DATE < until
) AS sales
