WITH RECURSIVE links AS (
    SELECT unnest([item_a_key, item_b_key]) AS item_key, unnest([item_b_key, item_a_key]) AS other
    FROM item_pairs
    WHERE orders_together >= 3 AND 20 * orders_together >= orders_a + orders_b - orders_together
), reached AS (
    SELECT DISTINCT item_key, item_key AS origin FROM basket_members
    UNION
    SELECT other, origin FROM reached JOIN links USING (item_key) WHERE origin < other
)
SELECT item_key, min(origin) AS cluster_key, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY item_key
