SELECT time_order_received_utc::DATE AS order_date, sum(courier_base_fee) AS total_courier_costs
FROM stg_purchase_logs
GROUP BY ALL
