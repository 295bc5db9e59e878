WITH added AS (
    SELECT * FROM dim_item_history
    WHERE valid_from_utc > (SELECT coalesce(max(valid_from_utc), '-infinity') FROM early_dim_item_history)
)
SELECT * FROM early_dim_item_history ANTI JOIN added USING (item_history_key)
UNION ALL
SELECT * FROM added
