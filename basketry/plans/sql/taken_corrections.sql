WITH readable AS (
    SELECT DISTINCT *, try_cast(regexp_extract(
        time_order_received_utc, '^(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)( Z| UTC)?$', 1
    ) AS TIMESTAMP) AS order_time
    FROM purchase_updates_raw
    WHERE order_time IS NOT NULL
)
SELECT purchase_key, order_time AS time_order_received_utc, customer_key, service_fee, courier_base_fee, courier_tip,
    total_basket_value, item_basket_description, landed_at
FROM readable
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY purchase_key)
    AND count(*) OVER (PARTITION BY purchase_key, landed_at) = 1
