SELECT category, total_revenue, avg_promo_unit_share AS promo_dependency,
    (SELECT count(DISTINCT order_date) FROM sales_rows WHERE category IS NOT DISTINCT FROM totals.category)
        AS active_days
FROM category_promo_dependence AS totals
