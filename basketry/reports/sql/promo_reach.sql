SELECT count(DISTINCT customer_key) AS total_customers,
    count(DISTINCT customer_key) FILTER (is_promo_order) AS promo_customers,
    (200 * promo_customers // nullif(total_customers, 0) + 1) // 2 * 0.01 AS pct_customers_using_promos
FROM fct_purchases
