SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'int_fx__daily_rates' AS model, 'not_null' AS check_name, 'rate_to_usd' AS column_name, CAST((SELECT count(*) FROM int_fx__daily_rates WHERE rate_to_usd IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'int_order_items__enriched' AS model, 'unique' AS check_name, 'order_item_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_item_id FROM int_order_items__enriched WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'int_order_items__enriched' AS model, 'not_null' AS check_name, 'order_item_id' AS column_name, CAST((SELECT count(*) FROM int_order_items__enriched WHERE order_item_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'int_order_items__enriched' AS model, 'not_null' AS check_name, 'gross_amount_usd' AS column_name, CAST((SELECT count(*) FROM int_order_items__enriched WHERE gross_amount_usd IS NULL) AS BIGINT) AS failures
)
