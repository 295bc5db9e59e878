SELECT * FROM taken_corrections
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_distance_line_meters) FROM stg_purchase_logs ANTI JOIN taken_corrections USING (purchase_key)
