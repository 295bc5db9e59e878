SELECT * FROM early_dim_item
UNION ALL
SELECT * FROM dim_item ANTI JOIN early_dim_item USING (item_key)
