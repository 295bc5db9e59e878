WITH days AS (
    SELECT time_order_received_utc::DATE AS order_date,
        avg(service_fee) AS avg_service_fee, avg(courier_base_fee) AS avg_courier_fee,
        avg(total_basket_value) AS avg_basket_value,
        (100 * sum(service_fee + courier_base_fee))::HUGEINT * count(total_basket_value) AS n,
        (100 * sum(total_basket_value))::HUGEINT * count(service_fee + courier_base_fee) AS d
    FROM stg_purchase_logs
    GROUP BY ALL
)
SELECT * EXCLUDE (n, d), (200 * n // nullif(d, 0) + sign(n) * sign(d)) // 2 * 0.01 AS fee_to_basket_ratio FROM days
