SELECT category, item_name_en, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_units
FROM sales_rows
GROUP BY ALL
ORDER BY total_revenue DESC, category NULLS FIRST, item_name_en NULLS FIRST
LIMIT 20
