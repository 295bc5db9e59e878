SELECT category, item_name_en,
    ((1000 * sum(avg_unit_price))::HUGEINT // (5 * nullif(count(avg_unit_price), 0)) + sign(sum(avg_unit_price)))
        // 2 * 0.01 AS avg_price,
    sum(units_sold)::BIGINT AS total_units
FROM rep_item_performance
GROUP BY ALL
