SELECT order_date, sum(quantity)::BIGINT AS promo_items_sold FROM sales_rows WHERE was_on_promo GROUP BY ALL
