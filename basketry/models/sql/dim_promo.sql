SELECT item_key || strftime(promo_start_date, '_%Y%m%d') || strftime(promo_end_date, '_%Y%m%d') AS promo_key,
    item_key, promo_start_date::TIMESTAMP AS promo_start_utc, promo_end_date::TIMESTAMP AS promo_end_utc,
    lower(regexp_replace(promo_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS promo_type,
    try_cast(regexp_extract(discount_in_percentage, '^-?\d{1,9}$') AS BIGINT) AS discount_in_percentage,
    (SELECT promo_start_date <= clock AND clock < promo_end_date FROM load_time) AS is_current_promo,
    promo_end_date - promo_start_date AS promo_length_days
FROM stg_promos
