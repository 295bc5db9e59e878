WITH entries AS (
    SELECT regexp_replace(unnest(string_split(items_in_basket, ',')), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS item_key
    FROM fct_purchases
)
SELECT item_key, count(*) AS invalid_item_rows FROM entries ANTI JOIN dim_item USING (item_key) GROUP BY ALL
