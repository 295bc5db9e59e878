WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item_key) AS baskets FROM basket_members)
SELECT a.item_key AS item_a_key, b.item_key AS item_b_key, count(*) AS orders_together,
    a.baskets AS orders_a, b.baskets AS orders_b
FROM counted AS a JOIN counted AS b USING (purchase_key)
WHERE a.item_key < b.item_key
GROUP BY ALL
