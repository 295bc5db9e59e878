SELECT customer_key,
    min(time_order_received_utc) AS first_purchase_date, max(time_order_received_utc) AS last_purchase_date,
    count(*) AS total_purchases, total_purchases > 1 AS is_returning_customer
FROM stg_purchase_logs
GROUP BY customer_key
