SELECT dataset, key_value, count(*) AS copies
FROM (
    SELECT 'item_logs_raw', log_item_id FROM item_logs_raw
    UNION ALL SELECT 'purchase_logs_raw', purchase_key FROM purchase_logs_raw
    UNION ALL SELECT 'dim_item_history', item_history_key FROM dim_item_history
    UNION ALL SELECT 'dim_promo', promo_key FROM dim_promo
    UNION ALL SELECT 'fct_purchases_items', purchase_item_key FROM fct_purchases_items
) AS keyed(dataset, key_value)
GROUP BY ALL
HAVING count(key_value) > 1
