SELECT * FROM early_fct_purchases
UNION ALL
SELECT * FROM fct_purchases
WHERE time_order_received_utc > (SELECT coalesce(max(time_order_received_utc), '-infinity') FROM early_fct_purchases)
