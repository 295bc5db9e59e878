SELECT *
FROM (
    SELECT 'purchase_logs_raw', count(*), count(DISTINCT purchase_key), NULL FROM purchase_logs_raw
    UNION ALL SELECT 'item_logs_raw', count(*), count(DISTINCT log_item_id), count(DISTINCT item_key) FROM item_logs_raw
    UNION ALL SELECT 'promos_raw', count(*), count(DISTINCT item_key), count(DISTINCT item_key) FROM promos_raw
    UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_key), NULL FROM dim_customer
    UNION ALL SELECT 'dim_item_history', count(*), count(DISTINCT log_item_id), count(DISTINCT item_key)
    FROM dim_item_history
    UNION ALL SELECT 'dim_item', count(*), count(DISTINCT item_key), count(DISTINCT item_key) FROM dim_item
    UNION ALL SELECT 'dim_promo', count(*), count(DISTINCT promo_key), count(DISTINCT item_key) FROM dim_promo
    UNION ALL SELECT 'fct_purchases', count(*), count(DISTINCT purchase_key), NULL FROM fct_purchases
    UNION ALL SELECT 'fct_purchases_items', count(*), count(DISTINCT purchase_item_key), count(DISTINCT item_key)
    FROM fct_purchases_items
    UNION ALL SELECT 'rep_category_performance', count(*), count(DISTINCT category_date_key), NULL
    FROM rep_category_performance
    UNION ALL SELECT 'rep_item_performance', count(*), count(DISTINCT item_date_key), count(DISTINCT item_key)
    FROM rep_item_performance
) AS profiles(dataset, row_count, distinct_keys, distinct_items)
