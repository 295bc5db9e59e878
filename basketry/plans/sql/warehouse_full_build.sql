SELECT dataset, row_count, coalesce(total, 0) AS control_total
FROM (
    SELECT 'dim_customer', count(*), sum(total_purchases)::DOUBLE FROM dim_customer
    UNION ALL SELECT 'dim_item_history', count(*), sum(price_including_vat) FROM dim_item_history
    UNION ALL SELECT 'dim_item', count(*), sum(current_price_including_vat) FROM dim_item
    UNION ALL SELECT 'dim_promo', count(*), sum(promo_length_days) FROM dim_promo
    UNION ALL SELECT 'fct_purchases', count(*), sum(total_basket_value) FROM fct_purchases
    UNION ALL SELECT 'fct_purchases_items', count(*), sum(quantity * item_price_at_purchase) FROM fct_purchases_items
    UNION ALL SELECT 'rep_category_performance', count(*), sum(revenue) FROM rep_category_performance
    UNION ALL SELECT 'rep_item_performance', count(*), sum(revenue) FROM rep_item_performance
) AS totals(dataset, row_count, total)
