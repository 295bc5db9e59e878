SELECT date_trunc('month', first_purchase_date)::DATE AS first_purchase_month, count(*) AS new_customers
FROM dim_customer
GROUP BY ALL
