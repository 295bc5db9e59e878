SELECT log_item_id, count(*) AS versions, count(DISTINCT coalesce(price::TEXT, 'missing')) AS distinct_prices,
    count(*) FILTER (price > 0) AS positive_versions, min(price) AS min_price, max(price) AS max_price,
    distinct_prices > 1 AS differs_in_price
FROM item_versions
GROUP BY log_item_id
HAVING versions > 1
