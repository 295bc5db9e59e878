SELECT strftime(time_order_received_utc, '%Y-%m') AS order_month, sum(total_basket_value) AS total_revenue
FROM stg_purchase_logs
GROUP BY ALL
