WITH null_counts AS (
    SELECT 'rep_category_performance' AS dataset, count(*) - count(COLUMNS(*)) FROM rep_category_performance
    UNION ALL BY NAME SELECT 'rep_item_performance' AS dataset, count(*) - count(COLUMNS(*)) FROM rep_item_performance
), outcomes AS (
    SELECT dataset, column_name, 'not_null' AS test_name, failures
    FROM null_counts UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
    UNION ALL SELECT 'rep_category_performance', 'category_date_key', 'unique', count(*)
    FROM (SELECT 1 FROM rep_category_performance GROUP BY category_date_key HAVING count(category_date_key) > 1)
    UNION ALL SELECT 'rep_item_performance', 'item_date_key', 'unique', count(*)
    FROM (SELECT 1 FROM rep_item_performance GROUP BY item_date_key HAVING count(item_date_key) > 1)
    UNION ALL SELECT 'rep_item_performance', 'item_key', 'relationships', count(item_key)
    FROM rep_item_performance ANTI JOIN dim_item USING (item_key)
)
SELECT *, failures = 0 AS passed FROM outcomes
