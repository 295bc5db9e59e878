WITH parsed AS (
    SELECT *, if(json_valid(payload_json), payload_json, '{}')::JSON AS doc,
        list_filter(json_extract(doc, '$.name[*]'), lambda n: (n ->> '$.lang') = 'en')[1] AS english,
        doc -> '$.price_attributes[0]' AS pricing
    FROM stg_item_logs
), typed AS (
    SELECT log_item_id, item_key, time_log_created_utc AS valid_from_utc, payload_json,
        coalesce(json_value(doc, '$.brand_name') ->> '$', 'unknown_brand') AS brand_name,
        json_value(doc, '$.item_category') ->> '$' AS category,
        json_value(english, '$.value') ->> '$' AS item_name_en,
        try_cast(regexp_extract(pricing ->> '$.product_base_price', '^-?\d{1,9}(\.\d+)?$') AS DECIMAL(12, 2)) AS price,
        try_cast(regexp_extract(pricing ->> '$.vat_rate_in_percent', '^-?\d{1,9}$') AS BIGINT) AS vat_percentage,
        try_cast(regexp_extract(doc ->> '$.weight_in_grams', '^-?\d{1,9}$') AS BIGINT) AS weight_in_grams,
        try_cast(regexp_extract(
            doc ->> '$.time_item_created_in_source_utc',
            '^(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)( Z| UTC)?$', 1
        ) AS TIMESTAMP) AS time_item_created_in_source_utc
    FROM parsed
)
SELECT *,
    CASE WHEN price > 0 THEN 'positive' WHEN price = 0 THEN 'zero' WHEN price < 0 THEN 'negative' ELSE 'missing' END
        AS price_type,
    row_number() OVER version_order AS version_no,
    lead(valid_from_utc) OVER version_order AS valid_to_utc
FROM typed
WINDOW version_order AS (
    PARTITION BY item_key ORDER BY valid_from_utc, log_item_id, price NULLS FIRST, payload_json NULLS FIRST)
