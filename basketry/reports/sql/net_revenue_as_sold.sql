WITH months AS (
    SELECT date_trunc('month', time_order_received_utc)::DATE AS order_month, category,
        sum(quantity)::BIGINT AS units_sold, sum(quantity * line.price) AS gross_revenue,
        round(sum(quantity * line.price * discount) * 0.01, 2) AS discount_cost
    FROM paid_lines AS line
    JOIN item_versions AS listed ON listed.item_key = line.item_key
        AND valid_from_utc <= time_order_received_utc AND time_order_received_utc < coalesce(valid_to_utc, 'infinity')
    GROUP BY ALL
)
SELECT *, gross_revenue - discount_cost AS net_revenue FROM months
