SELECT category, sum(quantity * is_promo_order::INT)::BIGINT AS promo_units,
    sum(quantity * (NOT is_promo_order)::INT)::BIGINT AS non_promo_units,
    (200 * promo_units // nullif(sum(quantity), 0) + sign(promo_units) * sign(sum(quantity))) // 2 * 0.01
        AS promo_unit_ratio
FROM sales_rows
GROUP BY category
