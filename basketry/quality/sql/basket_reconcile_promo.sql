WITH valued AS (
    SELECT purchase_key, sum(revenue) AS gross, sum(revenue * (100 - coalesce(discount_in_percentage, 0))) * 0.01 AS net
    FROM sales_rows LEFT JOIN promotions_met USING (purchase_key, item_key)
    GROUP BY ALL
)
SELECT purchase_key, total_basket_value AS recorded_basket_value, net AS discounted_basket_value,
    gross AS gross_basket_value, round(net - total_basket_value, 2) AS value_difference
FROM valued JOIN stg_purchase_logs USING (purchase_key)
WHERE abs(net - total_basket_value) > 0.05
