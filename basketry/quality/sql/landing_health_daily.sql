SELECT dataset, landed_at::DATE AS landing_date, count(*) AS rows_landed, count(*) FILTER (NOT usable) AS rows_rejected,
    count(*) FILTER (usable AND landed_at > event_time + INTERVAL 48 HOURS) AS rows_late,
    max(event_time) FILTER (usable) AS newest_event_utc
FROM (
    SELECT 'purchase_logs_raw', landed_at, time_order_received_utc, time_order_received_utc IS NOT NULL
    FROM typed_order_rows
    UNION ALL
    SELECT 'item_logs_raw', landed_at, time_log_created_utc, item_key IS NOT NULL AND time_log_created_utc IS NOT NULL
    FROM typed_log_rows
    UNION ALL
    SELECT 'promos_raw', landed_at, promo_start_date,
        item_key IS NOT NULL AND promo_start_date IS NOT NULL AND promo_end_date IS NOT NULL
    FROM promos_raw
) AS landed(dataset, landed_at, event_time, usable)
GROUP BY ALL
