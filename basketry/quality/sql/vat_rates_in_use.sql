SELECT vat_percentage, count(*) AS versions, count(DISTINCT item_key) AS item_count FROM item_versions GROUP BY ALL
