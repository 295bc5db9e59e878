SELECT item_name_en, category,
    ((1000 * sum(promo_unit_share))::HUGEINT // (5 * nullif(count(promo_unit_share), 0)) + sign(sum(promo_unit_share)))
        // 2 * 0.01 AS promo_dependency,
    sum(revenue) AS total_revenue
FROM rep_item_performance
GROUP BY ALL
