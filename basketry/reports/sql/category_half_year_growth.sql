WITH halves AS (
    SELECT category,
        sum(cents) FILTER (month < '2023-07-01') AS cents_1,
        nullif(count(*) FILTER (month < '2023-07-01'), 0) AS months_1,
        sum(cents) FILTER (month >= '2023-07-01') AS cents_2,
        nullif(count(*) FILTER (month >= '2023-07-01'), 0) AS months_2,
        cents_2 * months_1 - cents_1 * months_2 AS gain
    FROM category_month_cents
    GROUP BY category
)
SELECT category,
    (2 * cents_1 // months_1 + sign(cents_1)) // 2 * 0.01 AS avg_monthly_revenue_h1,
    (2 * cents_2 // months_2 + sign(cents_2)) // 2 * 0.01 AS avg_monthly_revenue_h2,
    (2 * gain // (months_1 * months_2) + sign(gain)) // 2 * 0.01 AS absolute_growth,
    (200 * gain // nullif(cents_1 * months_2, 0) + sign(gain) * sign(cents_1)) // 2 * 0.01 AS growth_rate
FROM halves
