SELECT is_returning_customer, count(*) AS num_customers, avg(total_purchases) AS avg_purchases
FROM dim_customer GROUP BY ALL
