WITH engagement AS (
    SELECT customer_key, DATE '2024-01-01' - max(time_order_received_utc)::DATE AS recency_days, count(*) AS frequency,
        coalesce(sum(total_basket_value), 0) AS monetary
    FROM stg_purchase_logs
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS monetary_score
FROM engagement
