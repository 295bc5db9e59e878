SELECT item_key, brand_name, category, item_name_en, weight_in_grams, newest.price AS current_price_including_vat,
    newest.price <= 0 AS has_no_positive_price, newest.since AS price_effective_from_utc,
    valid_from_utc AS last_seen_in_logs_utc
FROM item_versions
LEFT JOIN (
    SELECT item_key, arg_max(price, valid_from_utc) AS price, max(valid_from_utc) AS since FROM real_prices GROUP BY ALL
) AS newest USING (item_key)
WHERE valid_to_utc IS NULL
