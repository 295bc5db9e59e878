SELECT * FROM early_fct_purchases_items
UNION ALL
SELECT * FROM fct_purchases_items
WHERE time_order_received_utc >
    (SELECT coalesce(max(time_order_received_utc), '-infinity') FROM early_fct_purchases_items)
