WITH loads AS (
    SELECT landed_at::DATE AS landing_date, max(time_order_received_utc) AS newest FROM stg_purchase_logs GROUP BY ALL
), watermarks AS (
    SELECT landing_date, (SELECT max(newest) FROM loads WHERE landing_date < today.landing_date) AS watermark_utc
    FROM loads AS today
)
SELECT landing_date, watermark_utc, count(*) AS orders_landed,
    count(*) FILTER (time_order_received_utc <= watermark_utc) AS orders_lost,
    coalesce(sum(total_basket_value) FILTER (time_order_received_utc <= watermark_utc), 0) AS basket_value_lost
FROM stg_purchase_logs JOIN watermarks ON landing_date = landed_at::DATE
GROUP BY ALL
