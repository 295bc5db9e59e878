SELECT category, (2 * sum(step) // count(step) + sign(sum(step))) // 2 * 0.01 AS avg_monthly_change
FROM (SELECT category, cents - lag(cents) OVER (PARTITION BY category ORDER BY month) AS step FROM category_month_cents)
WHERE step IS NOT NULL
GROUP BY ALL
