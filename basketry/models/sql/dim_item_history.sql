SELECT item_key || strftime(valid_from_utc, '_%Y%m%d%H%M%S_') || coalesce(rtrim(rtrim(price::TEXT, '0'), '.'),
    'missing')
        AS item_history_key,
    log_item_id, item_key, brand_name, category, item_name_en, price AS price_including_vat, vat_percentage, price_type,
    weight_in_grams, time_item_created_in_source_utc, valid_from_utc, valid_to_utc
FROM item_versions
