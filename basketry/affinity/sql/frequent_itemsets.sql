WITH twos AS (
    SELECT purchase_key, [a.item_key, b.item_key] AS items
    FROM basket_members AS a JOIN basket_members AS b USING (purchase_key)
    WHERE a.item_key < b.item_key
    QUALIFY count(*) OVER (PARTITION BY items) >= 10
), threes AS (
    SELECT purchase_key, list_append(items, item_key) AS longer
    FROM twos JOIN basket_members USING (purchase_key)
    WHERE item_key > items[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= 10
), fours AS (
    SELECT purchase_key, list_append(longer, item_key)
    FROM threes JOIN basket_members USING (purchase_key)
    WHERE item_key > longer[-1]
)
SELECT array_to_string(items, ',') AS item_keys, len(items) AS set_size, count(*) AS orders
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY items
HAVING count(*) >= 10
