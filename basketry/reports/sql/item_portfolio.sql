WITH items AS (
    SELECT item_key, item_name_en, category, sum(quantity * price) AS total_revenue,
        count(DISTINCT time_order_received_utc::DATE) AS active_days,
        sum(quantity * coalesce(was_on_promo, 0)) AS promoted, sum(quantity) AS units
    FROM priced_lines
    JOIN dim_item USING (item_key)
    LEFT JOIN (SELECT DISTINCT purchase_key, item_key, 1 AS was_on_promo FROM promotions_met)
        USING (purchase_key, item_key)
    GROUP BY ALL
), scored AS (
    SELECT * EXCLUDE (promoted, units),
        (2000 * promoted // nullif(units, 0) + sign(promoted) * sign(units)) // 2 * 0.001 AS promoted_share,
        1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS revenue_score
    FROM items
)
SELECT *,
    CASE WHEN promoted_share >= 0.3 THEN 'fragile' WHEN revenue_score = 5 THEN 'star'
        WHEN revenue_score = 1 THEN 'niche' ELSE 'steady' END AS role
FROM scored
