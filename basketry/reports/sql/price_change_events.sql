WITH run_starts AS (
    SELECT * FROM real_prices
    QUALIFY coalesce(price != lag(price) OVER (PARTITION BY item_key ORDER BY valid_from_utc), true)
), changes AS (
    SELECT item_key, valid_from_utc AS changed_at_utc, lag(price) OVER runs AS old_price, price AS new_price,
        lag(valid_from_utc) OVER runs AS old_price_since_utc
    FROM run_starts
    WINDOW runs AS (PARTITION BY item_key ORDER BY valid_from_utc)
)
SELECT *,
    (20000 * (100 * (new_price - old_price))::HUGEINT // (100 * old_price)::HUGEINT + sign(new_price - old_price))
        // 2 * 0.0001 AS change_rate
FROM changes
WHERE old_price IS NOT NULL
