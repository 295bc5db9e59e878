SELECT time_order_received_utc::DATE AS order_date, count(*) AS orders,
    avg(delivery_distance_line_meters) AS avg_delivery_distance_m,
    max(delivery_distance_line_meters) AS max_delivery_distance_m
FROM stg_purchase_logs
GROUP BY ALL
