WITH RECURSIVE links AS (
    SELECT *, orders_together / sum(orders_together) OVER (PARTITION BY item_key) AS share
    FROM (
        SELECT unnest([item_a_key, item_b_key]) AS item_key, unnest([item_b_key, item_a_key]) AS other, orders_together
        FROM item_pairs
    )
), walk AS (
    SELECT item_key, count(*) AS neighbours, 1 / count(*) OVER () AS score, count(*) OVER () AS items, 0 AS steps
    FROM links
    GROUP BY item_key
    UNION ALL
    SELECT other, count(*), 0.15 / items + 0.85 * sum(score * share), items, steps + 1
    FROM walk JOIN links USING (item_key)
    WHERE steps < 20
    GROUP BY other, items, steps
)
SELECT item_key, neighbours, score FROM walk WHERE steps = 20
