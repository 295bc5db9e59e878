SELECT * REPLACE (
    try_cast(regexp_extract(
        time_log_created_utc, '^(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)( Z| UTC)?$', 1
    ) AS TIMESTAMP) AS time_log_created_utc)
FROM item_logs_raw
WHERE landed_at < (SELECT landed_before FROM load_time)
