WITH elements AS (
    SELECT purchase_key, time_order_received_utc, customer_key,
        unnest(json_extract(if(json_valid(item_basket_description), item_basket_description, '[]'), '$[*]')) AS element
    FROM stg_purchase_logs
)
SELECT * EXCLUDE (element),
    element ->> '$.item_key' AS item_key,
    try_cast(regexp_extract(element ->> '$.item_count', '^-?\d{1,9}$') AS BIGINT) AS quantity
FROM elements
WHERE json_type(element, '$.item_key') NOT IN ('NULL', 'OBJECT', 'ARRAY') AND quantity IS NOT NULL
