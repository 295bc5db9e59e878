SELECT a.item_key AS item_a_key, a.item_name_en AS item_a_name, a.category AS item_a_category,
    b.item_key AS item_b_key, b.item_name_en AS item_b_name, b.category AS item_b_category,
    count(*) AS times_bought_together
FROM sales_rows AS a JOIN sales_rows AS b USING (purchase_key)
WHERE a.item_key < b.item_key
GROUP BY ALL
ORDER BY times_bought_together DESC, item_a_key, item_b_key
LIMIT 20
