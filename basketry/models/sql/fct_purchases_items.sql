SELECT purchase_key || '_' || item_key AS purchase_item_key, purchase_key, time_order_received_utc, item_key, quantity,
    price AS item_price_at_purchase, met.item_key IS NOT NULL AS was_on_promo, discount_in_percentage
FROM priced_lines
LEFT JOIN (SELECT DISTINCT * FROM promotions_met) AS met USING (purchase_key, item_key)
