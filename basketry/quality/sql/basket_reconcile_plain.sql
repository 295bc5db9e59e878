SELECT count(*) AS checked_orders,
    count(*) FILTER (abs(gross - total_basket_value) > 0.05) AS mismatched_non_promo_orders
FROM fct_purchases
JOIN (SELECT purchase_key, sum(quantity * price) AS gross FROM priced_lines GROUP BY ALL) USING (purchase_key)
WHERE NOT is_promo_order
