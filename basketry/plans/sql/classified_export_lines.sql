WITH split AS (
    SELECT file_name, line_text, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM order_file_lines
)
SELECT file_name, fields[2] AS purchase_key,
    try_cast(regexp_extract(
        fields[1], '^(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)( Z| UTC)?$', 1
    ) AS TIMESTAMP) AS time_order_received_utc,
    fields[3] AS customer_key,
    try_cast(fields[4] AS BIGINT) AS delivery_distance_line_meters,
    try_cast(fields[5] AS DECIMAL(12, 2)) AS service_fee,
    try_cast(fields[6] AS DECIMAL(12, 2)) AS courier_base_fee,
    try_cast(fields[7] AS DECIMAL(12, 2)) AS total_basket_value,
    fields[8] AS item_basket_description,
    CASE
        WHEN coalesce(line_text, '') IN (
            '',
            'time_order_received_utc,purchase_key,customer_key,delivery_distance_line_meters,'
            || 'service_fee,courier_base_fee,total_basket_value,item_basket_description'
        ) THEN 'skipped'
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}')
            AND time_order_received_utc IS NOT NULL AND purchase_key IS NOT NULL
            AND regexp_full_match(coalesce(fields[4], '0'), '-?\d{1,9}')
            AND list_bool_and([regexp_full_match(coalesce(amount, '0'), '-?\d{1,9}(\.\d+)?') FOR amount IN fields[5:7]])
            THEN 'accepted'
        ELSE 'rejected'
    END AS verdict
FROM split
