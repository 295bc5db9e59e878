SELECT * EXCLUDE (baskets), orders_together / baskets AS support,
    orders_together / orders_a AS confidence_a_to_b, orders_together / orders_b AS confidence_b_to_a,
    orders_together * baskets / (orders_a * orders_b) AS lift
FROM (SELECT *, (SELECT count(DISTINCT purchase_key) FROM basket_members) AS baskets FROM item_pairs)
WHERE orders_together >= 5
