WITH traffic AS (
    SELECT time_order_received_utc::DATE AS day, count(*) AS orders FROM stg_purchase_logs GROUP BY ALL
), sold AS (
    SELECT item_key, time_order_received_utc::DATE AS day, sum(quantity) AS units
    FROM priced_lines
    WHERE quantity > 0
    GROUP BY ALL
), days AS (
    SELECT item_key, orders, coalesce(units, 0) AS units, CASE WHEN EXISTS (
            SELECT 1 FROM stg_promos
            WHERE item_key = listed.item_key AND promo_start_date <= traffic.day AND traffic.day < promo_end_date
        ) THEN 'promo' WHEN (day - DATE '1970-01-01') % 2 = 0 THEN 'even' ELSE 'odd' END AS kind
    FROM (SELECT item_key, min(valid_from_utc)::DATE AS first_day FROM real_prices GROUP BY ALL) AS listed
    JOIN traffic ON day >= first_day
    LEFT JOIN sold USING (item_key, day)
), items AS (
    SELECT count(*) FILTER (kind = 'promo') AS days_on_promo,
        coalesce(sum(units) FILTER (kind = 'promo'), 0) AS units_on_promo,
        1e12 * (sum(units) FILTER (kind = 'even') / sum(orders) FILTER (kind = 'even')) AS pace,
        sum(units) FILTER (kind = 'odd') / sum(orders) FILTER (kind = 'odd')
            * coalesce(sum(orders) FILTER (kind = 'promo'), 0) AS expected,
        pace + expected IS NOT NULL AS is_rated
    FROM days
    GROUP BY item_key
)
SELECT strength, count(*) AS items, count(*) FILTER (days_on_promo > 0) AS promoted_items,
    sum(days_on_promo)::BIGINT AS promo_days, sum(units_on_promo)::BIGINT AS promo_units,
    sum(expected) FILTER (is_rated) AS expected_units, promo_units / nullif(expected_units, 0) AS lift
FROM (
    SELECT *, if(is_rated, 1 + 5 * (rank() OVER (rated ORDER BY pace) - 1) // count(*) OVER rated, NULL) AS strength
    FROM items WINDOW rated AS (PARTITION BY is_rated))
GROUP BY strength
