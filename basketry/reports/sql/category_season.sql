SELECT category, ['Winter', 'Spring', 'Summer', 'Autumn'][month(order_date) % 12 // 3 + 1] AS season,
    ((200 * sum(revenue))::HUGEINT // count(DISTINCT order_date) + sign(sum(revenue))) // 2 * 0.01 AS avg_revenue
FROM sales_rows
GROUP BY ALL
