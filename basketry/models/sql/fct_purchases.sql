SELECT purchase_key, time_order_received_utc, time_order_received_utc::DATE AS time_order_received_date, customer_key,
    if(customer_key IS NULL, NULL, count(*) OVER (PARTITION BY customer_key) > 1) AS is_returning_customer,
    delivery_distance_line_meters AS delivery_distance_meters, service_fee, courier_base_fee, total_basket_value,
    units AS total_items_in_basket, array_to_string(list_sort(items), ',') AS items_in_basket,
    purchase_key IN (SELECT purchase_key FROM promotions_met) AS is_promo_order
FROM stg_purchase_logs
LEFT JOIN (SELECT purchase_key, sum(quantity)::BIGINT AS units, list(DISTINCT item_key) AS items
FROM basket_lines GROUP BY ALL)
    USING (purchase_key)
