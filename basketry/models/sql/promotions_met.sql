-- Each promotion that was in force for an item of an order.
SELECT bought.purchase_key, bought.item_key, promo.discount_in_percentage
FROM (SELECT DISTINCT purchase_key, item_key, time_order_received_utc AS moment FROM basket_lines) AS bought
JOIN dim_promo AS promo ON promo.item_key = bought.item_key AND promo_start_utc <= moment AND moment < promo_end_utc
