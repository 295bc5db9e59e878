WITH null_counts AS (
    SELECT 'dim_customer' AS dataset, count(*) - count(COLUMNS(*)) FROM dim_customer
    UNION ALL BY NAME SELECT 'dim_item' AS dataset, count(*) - count(COLUMNS(*)) FROM dim_item
    UNION ALL BY NAME SELECT 'dim_promo' AS dataset, count(*) - count(COLUMNS(*)) FROM dim_promo
    UNION ALL BY NAME SELECT 'fct_purchases' AS dataset, count(*) - count(COLUMNS(*)) FROM fct_purchases
    UNION ALL BY NAME
    SELECT 'fct_purchases_items' AS dataset, count(*) - count(COLUMNS(* EXCLUDE (discount_in_percentage)))
    FROM fct_purchases_items
    UNION ALL BY NAME
    SELECT 'dim_item_history' AS dataset, count(*) - count(COLUMNS(* EXCLUDE (
        price_including_vat, weight_in_grams, time_item_created_in_source_utc, valid_to_utc)))
    FROM dim_item_history
), outcomes AS (
    SELECT dataset, column_name, 'not_null' AS test_name, failures
    FROM null_counts UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
    UNION ALL SELECT 'dim_customer', 'customer_key', 'unique', count(*)
    FROM (SELECT 1 FROM dim_customer GROUP BY customer_key HAVING count(customer_key) > 1)
    UNION ALL SELECT 'dim_item', 'item_key', 'unique', count(*)
    FROM (SELECT 1 FROM dim_item GROUP BY item_key HAVING count(item_key) > 1)
    UNION ALL SELECT 'dim_promo', 'promo_key', 'unique', count(*)
    FROM (SELECT 1 FROM dim_promo GROUP BY promo_key HAVING count(promo_key) > 1)
    UNION ALL SELECT 'fct_purchases', 'purchase_key', 'unique', count(*)
    FROM (SELECT 1 FROM fct_purchases GROUP BY purchase_key HAVING count(purchase_key) > 1)
    UNION ALL SELECT 'fct_purchases_items', 'purchase_item_key', 'unique', count(*)
    FROM (SELECT 1 FROM fct_purchases_items GROUP BY purchase_item_key HAVING count(purchase_item_key) > 1)
    UNION ALL SELECT 'dim_item_history', 'item_history_key', 'unique', count(*)
    FROM (SELECT 1 FROM dim_item_history GROUP BY item_history_key HAVING count(item_history_key) > 1)
    UNION ALL SELECT 'dim_promo', 'item_key', 'relationships', count(item_key)
    FROM dim_promo ANTI JOIN dim_item USING (item_key)
    UNION ALL SELECT 'fct_purchases_items', 'item_key', 'relationships', count(item_key)
    FROM fct_purchases_items ANTI JOIN dim_item USING (item_key)
    UNION ALL SELECT 'fct_purchases', 'customer_key', 'relationships', count(customer_key)
    FROM fct_purchases ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'fct_purchases_items', 'purchase_key', 'relationships', count(purchase_key)
    FROM fct_purchases_items ANTI JOIN fct_purchases USING (purchase_key)
    UNION ALL SELECT 'dim_item_history', 'price_type', 'accepted_values', count(DISTINCT price_type)
    FROM dim_item_history WHERE price_type NOT IN ('positive', 'negative', 'missing', 'zero')
)
SELECT *, failures = 0 AS passed FROM outcomes
