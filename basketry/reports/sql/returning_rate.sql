SELECT count(*) AS total_customers, count(*) FILTER (total_purchases > 1) AS returning_customers,
    returning_customers / nullif(total_customers, 0) AS returning_customer_rate
FROM dim_customer
WHERE customer_key IS NOT NULL
