SELECT * EXCLUDE (merge_action) FROM purchase_upsert
