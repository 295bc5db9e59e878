WITH cohorts AS (
    SELECT customer_key, date_trunc('month', first_purchase_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
    WHERE customer_key IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, time_order_received_utc::DATE) AS months_since,
    count(DISTINCT customer_key) AS active_customers, count(*) AS orders, cohort_size,
    (2000 * active_customers // cohort_size + 1) // 2 * 0.001 AS retention_rate
FROM stg_purchase_logs JOIN cohorts USING (customer_key)
GROUP BY cohort_month, months_since, cohort_size
