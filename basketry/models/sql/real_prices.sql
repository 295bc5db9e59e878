SELECT item_key, valid_from_utc, max(price) AS price FROM item_versions WHERE price > 0 GROUP BY ALL
