SELECT line.*, coalesce(best.discount, 0) AS discount
FROM priced_lines AS line
LEFT JOIN (SELECT purchase_key, item_key, max(discount_in_percentage) AS discount FROM promotions_met GROUP BY ALL)
    AS best
    USING (purchase_key, item_key)
