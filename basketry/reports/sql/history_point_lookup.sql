SELECT version_no, log_item_id, valid_from_utc, valid_to_utc, price AS price_including_vat,
    valid_from_utc <= TIMESTAMP '2023-07-01' AND coalesce(valid_to_utc > TIMESTAMP '2023-07-01', true)
        AS valid_at_instant
FROM item_versions
WHERE item_key = 'c49477796c0b9cb6a032b6fc3900d62c'
