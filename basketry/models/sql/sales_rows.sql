SELECT purchase_key, customer_key, time_order_received_date AS order_date, is_promo_order, item_key, item_name_en,
    category, quantity, item_price_at_purchase, quantity * item_price_at_purchase AS revenue, was_on_promo
FROM fct_purchases_items
JOIN fct_purchases USING (purchase_key)
JOIN dim_item USING (item_key)
