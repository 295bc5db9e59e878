-- Unlike a table that is loaded alone, each table here builds on its upstream tables as they are stored.
WITH stored_prices AS (
    SELECT item_key, valid_from_utc, max(price_including_vat) AS price
    FROM dim_item_history_incremental
    WHERE price_including_vat > 0
    GROUP BY ALL
), stored_items AS (
    SELECT item_key, category, current_price_including_vat AS price FROM early_dim_item
    UNION ALL
    SELECT item_key, category, (SELECT arg_max(price, valid_from_utc) FROM stored_prices WHERE item_key = item.item_key)
    FROM dim_item AS item
    SEMI JOIN dim_item_history_incremental USING (item_key)
    ANTI JOIN early_dim_item USING (item_key)
), newer_lines AS (
    SELECT purchase_key, item_key, quantity, time_order_received_utc AS moment
    FROM basket_lines
    WHERE moment > (SELECT coalesce(max(time_order_received_utc), '-infinity') FROM early_fct_purchases_items)
), discounts AS (
    SELECT DISTINCT purchase_key, item_key, discount_in_percentage
    FROM newer_lines JOIN dim_promo_incremental USING (item_key)
    WHERE promo_start_utc <= moment AND moment < promo_end_utc
), stored_lines AS (
    SELECT purchase_key, item_key, quantity * item_price_at_purchase AS revenue FROM early_fct_purchases_items
    UNION ALL
    SELECT line.purchase_key, line.item_key, quantity * price
    FROM newer_lines AS line
    ASOF JOIN stored_prices AS known ON line.item_key = known.item_key AND line.moment >= known.valid_from_utc
    LEFT JOIN discounts ON discounts.purchase_key = line.purchase_key AND discounts.item_key = line.item_key
), stored_sales AS (
    SELECT time_order_received_date AS order_date, item_key, category, revenue
    FROM stored_lines JOIN fct_purchases_incremental USING (purchase_key) JOIN stored_items USING (item_key)
    WHERE order_date > (SELECT coalesce(max(order_date), '-infinity') FROM early_rep_category_performance)
), category_days AS (
    SELECT revenue FROM early_rep_category_performance
    UNION ALL SELECT sum(revenue) FROM stored_sales GROUP BY order_date, category
), item_days AS (
    SELECT revenue FROM early_rep_item_performance
    UNION ALL SELECT sum(revenue) FROM stored_sales GROUP BY order_date, item_key
)
SELECT dataset, row_count, coalesce(total, 0) AS control_total
FROM (
    SELECT 'dim_customer', count(*), sum(total_purchases)::DOUBLE FROM dim_customer
    UNION ALL SELECT 'dim_item_history', count(*), sum(price_including_vat) FROM dim_item_history_incremental
    UNION ALL SELECT 'dim_item', count(*), sum(price) FROM stored_items
    UNION ALL SELECT 'dim_promo', count(*), sum(promo_length_days) FROM dim_promo_incremental
    UNION ALL SELECT 'fct_purchases', count(*), sum(total_basket_value) FROM fct_purchases_incremental
    UNION ALL SELECT 'fct_purchases_items', count(*), sum(revenue) FROM stored_lines
    UNION ALL SELECT 'rep_category_performance', count(*), sum(revenue) FROM category_days
    UNION ALL SELECT 'rep_item_performance', count(*), sum(revenue) FROM item_days
) AS totals(dataset, row_count, total)
