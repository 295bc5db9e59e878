WITH windows AS (
    SELECT DISTINCT item_key, promo_start_date, promo_end_date FROM stg_promos WHERE promo_start_date < promo_end_date
), volumes AS (
    SELECT item_key, promo_start_date, promo_end_date,
        coalesce(sum(quantity) FILTER (day >= promo_start_date AND day < promo_end_date), 0)::BIGINT AS promo_units,
        coalesce(sum(quantity) FILTER (day >= promo_start_date - 28 AND day < promo_start_date), 0)::BIGINT
            AS baseline_units
    FROM windows
    LEFT JOIN (SELECT item_key, time_order_received_utc::DATE AS day, quantity FROM basket_lines) USING (item_key)
    GROUP BY ALL
)
SELECT *,
    if(baseline_units > 0, promo_units / (promo_end_date - promo_start_date) / (baseline_units / 28), NULL)
        AS uplift_ratio,
    EXISTS (
        SELECT 1 FROM windows
        WHERE item_key = volumes.item_key
            AND promo_start_date < volumes.promo_start_date AND promo_end_date > volumes.promo_start_date - 28
    ) AS baseline_has_promo
FROM volumes
