SELECT is_promo_order, count(*) AS order_count, count(DISTINCT customer_key) AS customers
FROM fct_purchases GROUP BY ALL
