SELECT item_key, bool_or(brand_name = 'unknown_brand') AS has_unknown_brand,
    count(*) FILTER (price > 0) = 0 AS never_positive_price, arg_max(price_type, version_no) AS current_price_type,
    count(*) AS versions
FROM item_versions
GROUP BY item_key
HAVING has_unknown_brand OR never_positive_price OR current_price_type != 'positive'
