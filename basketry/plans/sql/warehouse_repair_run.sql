WITH lookback AS (SELECT coalesce(max(time_order_received_date) - 14, '-infinity') AS since FROM early_fct_purchases),
orders_after AS (
    FROM early_fct_purchases WHERE time_order_received_utc < (FROM lookback)
    UNION ALL FROM fct_purchases WHERE time_order_received_utc >= (FROM lookback)),
lines_after AS (
    FROM early_fct_purchases_items WHERE time_order_received_utc < (FROM lookback)
    UNION ALL FROM fct_purchases_items WHERE time_order_received_utc >= (FROM lookback)),
category_days_after AS (
    FROM early_rep_category_performance WHERE order_date < (FROM lookback)
    UNION ALL FROM rep_category_performance WHERE order_date >= (FROM lookback)),
item_days_after AS (
    FROM early_rep_item_performance WHERE order_date < (FROM lookback)
    UNION ALL FROM rep_item_performance WHERE order_date >= (FROM lookback))
SELECT dataset, row_count, coalesce(total, 0) AS control_total, changed_rows
FROM (
    SELECT 'dim_customer', count(*), sum(total_purchases)::DOUBLE,
        (SELECT count(*) FROM (FROM dim_customer EXCEPT ALL FROM early_dim_customer))
    FROM dim_customer
    UNION ALL SELECT 'dim_item_history', count(*), sum(price_including_vat)::DOUBLE,
        (SELECT count(*) FROM (FROM dim_item_history EXCEPT ALL FROM early_dim_item_history))
    FROM dim_item_history
    UNION ALL SELECT 'dim_item', count(*), sum(current_price_including_vat)::DOUBLE,
        (SELECT count(*) FROM (FROM dim_item EXCEPT ALL FROM early_dim_item))
    FROM dim_item
    UNION ALL SELECT 'dim_promo', count(*), sum(promo_length_days)::DOUBLE,
        (SELECT count(*) FROM (FROM dim_promo EXCEPT ALL FROM early_dim_promo))
    FROM dim_promo
    UNION ALL SELECT 'fct_purchases', count(*), sum(total_basket_value)::DOUBLE,
        (SELECT count(*) FROM (FROM orders_after EXCEPT ALL FROM early_fct_purchases))
    FROM orders_after
    UNION ALL SELECT 'fct_purchases_items', count(*), sum(quantity * item_price_at_purchase)::DOUBLE,
        (SELECT count(*) FROM (FROM lines_after EXCEPT ALL FROM early_fct_purchases_items))
    FROM lines_after
    UNION ALL SELECT 'rep_category_performance', count(*), sum(revenue)::DOUBLE,
        (SELECT count(*) FROM (FROM category_days_after EXCEPT ALL FROM early_rep_category_performance))
    FROM category_days_after
    UNION ALL SELECT 'rep_item_performance', count(*), sum(revenue)::DOUBLE,
        (SELECT count(*) FROM (FROM item_days_after EXCEPT ALL FROM early_rep_item_performance))
    FROM item_days_after
) AS totals(dataset, row_count, total, changed_rows)
