WITH crowded_days AS (
    SELECT item_key, day::DATE AS day, count(*) AS promos
    FROM (SELECT item_key, unnest(range(promo_start_utc, promo_end_utc, INTERVAL 1 DAY)) AS day FROM dim_promo)
    GROUP BY ALL
    HAVING promos > 1
)
SELECT item_key, min(day) AS overlap_start, max(day) + 1 AS overlap_end, max(promos) AS max_promos
FROM (SELECT *, day - (row_number() OVER (PARTITION BY item_key ORDER BY day))::INT AS run FROM crowded_days)
GROUP BY item_key, run
