SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, category, sum(revenue) AS revenue,
    sum(quantity)::BIGINT AS units_sold, count(DISTINCT purchase_key) AS orders,
    count(DISTINCT customer_key) AS customers
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM sales_rows)
GROUP BY ALL
