WITH stale AS (
    (SELECT * FROM rep_category_performance EXCEPT SELECT * FROM rep_category_performance_incremental)
    UNION ALL
    (SELECT * FROM rep_category_performance_incremental EXCEPT SELECT * FROM rep_category_performance)
)
SELECT date_trunc('month', order_date)::DATE AS order_month, sum(as_stored) AS stored_revenue,
    sum(as_rebuilt) AS rebuilt_revenue, sum(as_rebuilt - as_stored) AS missing_revenue,
    count(DISTINCT order_date) FILTER (order_date IN (SELECT order_date FROM stale)) AS stale_days
FROM (
    SELECT order_date, revenue AS as_stored, 0 AS as_rebuilt FROM rep_category_performance_incremental
    UNION ALL SELECT order_date, 0, revenue FROM rep_category_performance
)
GROUP BY order_month
