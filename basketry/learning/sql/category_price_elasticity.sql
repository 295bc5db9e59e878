WITH weeks AS (
    SELECT item_key, ln(sum(quantity)) AS y, ln(sum(quantity * price * (100 - discount)) / 100 / sum(quantity)) AS x
    FROM paid_lines
    WHERE quantity > 0 AND discount < 100
    GROUP BY item_key, date_trunc('week', time_order_received_utc)
), centred AS (
    SELECT item_key, x - avg(x) OVER item AS x, y - avg(y) OVER item AS y
    FROM weeks WINDOW item AS (PARTITION BY item_key)
)
SELECT category, count(*) AS observations, if(sum(x * x) < 1e-9, NULL, sum(x * y) / sum(x * x)) AS elasticity
FROM centred JOIN dim_item USING (item_key)
GROUP BY ALL
