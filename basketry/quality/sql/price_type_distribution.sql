SELECT price_type, count(*) AS versions, count(*) FILTER (valid_to_utc IS NULL) AS current_versions
FROM item_versions
GROUP BY ALL
