SELECT item_key,
    CASE WHEN item_key IN (SELECT item_key FROM real_prices) THEN 'not_yet_priced'
        WHEN item_key IN (SELECT item_key FROM item_versions) THEN 'never_priced' ELSE 'unknown_item' END AS reason,
    count(*) AS line_count, sum(quantity)::BIGINT AS units, count(DISTINCT purchase_key) AS orders,
    min(time_order_received_utc) AS first_order_utc, max(time_order_received_utc) AS last_order_utc
FROM basket_lines ANTI JOIN priced_lines USING (purchase_key, item_key)
GROUP BY item_key
