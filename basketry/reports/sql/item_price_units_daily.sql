SELECT order_date, item_key, item_name_en, avg(item_price_at_purchase) AS avg_price, sum(quantity)::BIGINT AS units_sold
FROM sales_rows
GROUP BY ALL
