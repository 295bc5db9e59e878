SELECT * EXCLUDE (landed_at), 'kept' AS merge_action
FROM stg_purchase_logs ANTI JOIN taken_corrections USING (purchase_key)
UNION ALL BY NAME
SELECT taken.* EXCLUDE (courier_tip, landed_at), original.delivery_distance_line_meters,
    if(original.purchase_key IS NULL, 'inserted', 'updated') AS merge_action
FROM taken_corrections AS taken
LEFT JOIN stg_purchase_logs AS original USING (purchase_key)
