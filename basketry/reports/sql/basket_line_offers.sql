SELECT line.purchase_key, line.time_order_received_utc, line.item_key, quantity, known.price AS list_price,
    met.item_key IS NOT NULL AS was_on_promo, best_discount
FROM basket_lines AS line
ASOF LEFT JOIN real_prices AS known
    ON line.item_key = known.item_key AND line.time_order_received_utc >= known.valid_from_utc
LEFT JOIN (
    SELECT purchase_key, item_key, max(discount_in_percentage) AS best_discount FROM promotions_met GROUP BY ALL
) AS met ON met.purchase_key = line.purchase_key AND met.item_key = line.item_key
