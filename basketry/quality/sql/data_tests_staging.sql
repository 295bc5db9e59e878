WITH null_counts AS (
    SELECT 'item_logs_raw' AS dataset, count(*) - count(COLUMNS(['log_item_id', 'item_key', 'time_log_created_utc']))
    FROM typed_log_rows
    UNION ALL BY NAME
    SELECT 'promos_raw' AS dataset, count(*) - count(COLUMNS(* EXCLUDE (promo_type, landed_at))) FROM promos_raw
    UNION ALL BY NAME
    SELECT 'purchase_logs_raw' AS dataset,
        count(*) - count(COLUMNS(['time_order_received_utc', 'purchase_key', 'customer_key']))
    FROM typed_order_rows
), outcomes AS (
    SELECT dataset, column_name, 'not_null' AS test_name, failures
    FROM null_counts UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
    UNION ALL
    SELECT 'purchase_logs_raw', 'purchase_key', 'unique', count(*)
    FROM (SELECT purchase_key FROM purchase_logs_raw GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM outcomes
