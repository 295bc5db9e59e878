SELECT * FROM early_rep_category_performance
UNION ALL
SELECT * FROM rep_category_performance
WHERE order_date > (SELECT coalesce(max(order_date), '-infinity') FROM early_rep_category_performance)
