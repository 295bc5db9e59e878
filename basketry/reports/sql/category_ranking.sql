SELECT category, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_units_sold,
    count(DISTINCT purchase_key) AS total_orders
FROM sales_rows
GROUP BY ALL
