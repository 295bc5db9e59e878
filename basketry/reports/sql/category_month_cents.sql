SELECT category, date_trunc('month', order_date)::DATE AS month, (100 * sum(revenue))::HUGEINT AS cents
FROM sales_rows
GROUP BY ALL
