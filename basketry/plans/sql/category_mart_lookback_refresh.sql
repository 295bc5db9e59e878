WITH refreshed AS (SELECT coalesce(max(order_date) - 14, '-infinity') AS since FROM early_rep_category_performance)
SELECT * FROM early_rep_category_performance WHERE order_date < (SELECT since FROM refreshed)
UNION ALL
SELECT * FROM rep_category_performance WHERE order_date >= (SELECT since FROM refreshed)
