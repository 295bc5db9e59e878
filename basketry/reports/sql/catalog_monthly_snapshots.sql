WITH instants AS (
    SELECT item_key, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS instant
    FROM dim_item
)
SELECT instant::DATE AS snapshot_date, item.item_key, category, item_name_en, known.price AS price_including_vat,
    count(promo_key) > 0 AS on_promo, max(discount_in_percentage) AS discount_in_percentage
FROM instants AS item
JOIN item_versions AS listed ON listed.item_key = item.item_key
    AND listed.valid_from_utc <= instant AND instant < coalesce(listed.valid_to_utc, 'infinity')
ASOF LEFT JOIN real_prices AS known ON known.item_key = item.item_key AND instant >= known.valid_from_utc
LEFT JOIN dim_promo AS promo
    ON promo.item_key = item.item_key AND promo_start_utc <= instant AND instant < promo_end_utc
GROUP BY ALL
