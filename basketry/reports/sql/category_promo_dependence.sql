SELECT category, sum(revenue) AS total_revenue,
    ((1000 * sum(promo_unit_share))::HUGEINT // (5 * nullif(count(promo_unit_share), 0)) + sign(sum(promo_unit_share)))
        // 2 * 0.01 AS avg_promo_unit_share,
    ((1000 * sum(promo_order_share))::HUGEINT // (5 * count(*)) + 1) // 2 * 0.01 AS avg_promo_order_share
FROM rep_category_performance
GROUP BY ALL
