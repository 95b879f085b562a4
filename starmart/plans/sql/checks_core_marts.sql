SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'dim_customers' AS model, 'unique' AS check_name, 'customer_key' AS column_name, CAST((SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_customers' AS model, 'not_null' AS check_name, 'customer_key' AS column_name, CAST((SELECT count(*) FROM dim_customers WHERE customer_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_customers' AS model, 'unique' AS check_name, 'customer_id' AS column_name, CAST((SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_customers' AS model, 'not_null' AS check_name, 'customer_id' AS column_name, CAST((SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'unique' AS check_name, 'product_key' AS column_name, CAST((SELECT count(*) FROM (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'not_null' AS check_name, 'product_key' AS column_name, CAST((SELECT count(*) FROM dim_products WHERE product_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'unique' AS check_name, 'product_id' AS column_name, CAST((SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'not_null' AS check_name, 'product_id' AS column_name, CAST((SELECT count(*) FROM dim_products WHERE product_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'unique' AS check_name, 'date_key' AS column_name, CAST((SELECT count(*) FROM (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'not_null' AS check_name, 'date_key' AS column_name, CAST((SELECT count(*) FROM dim_dates WHERE date_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'unique' AS check_name, 'date_day' AS column_name, CAST((SELECT count(*) FROM (SELECT date_day FROM dim_dates WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_dates' AS model, 'not_null' AS check_name, 'date_day' AS column_name, CAST((SELECT count(*) FROM dim_dates WHERE date_day IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'expression' AS check_name, 'gross_amount_usd' AS column_name, CAST((SELECT count(*) FROM fct_order_items WHERE NOT coalesce(gross_amount_usd >= 0, true)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'expression' AS check_name, 'quantity' AS column_name, CAST((SELECT count(*) FROM fct_order_items WHERE NOT coalesce(quantity > 0, true)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'unique' AS check_name, 'order_item_key' AS column_name, CAST((SELECT count(*) FROM (SELECT order_item_key FROM fct_order_items WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'not_null' AS check_name, 'order_item_key' AS column_name, CAST((SELECT count(*) FROM fct_order_items WHERE order_item_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'relationships' AS check_name, 'customer_key' AS column_name, CAST((SELECT count(*) FROM fct_order_items x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_key = x.customer_key)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'relationships' AS check_name, 'product_key' AS column_name, CAST((SELECT count(*) FROM fct_order_items x WHERE x.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = x.product_key)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'relationships' AS check_name, 'order_date_key' AS column_name, CAST((SELECT count(*) FROM fct_order_items x WHERE x.order_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_dates p WHERE p.date_key = x.order_date_key)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'accepted_values' AS check_name, 'order_status' AS column_name, CAST((SELECT count(DISTINCT order_status) FROM fct_order_items WHERE order_status IS NOT NULL AND order_status NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_order_items' AS model, 'not_null' AS check_name, 'gross_amount_usd' AS column_name, CAST((SELECT count(*) FROM fct_order_items WHERE gross_amount_usd IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_orders' AS model, 'unique' AS check_name, 'order_key' AS column_name, CAST((SELECT count(*) FROM (SELECT order_key FROM fct_orders WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_orders' AS model, 'not_null' AS check_name, 'order_key' AS column_name, CAST((SELECT count(*) FROM fct_orders WHERE order_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_orders' AS model, 'relationships' AS check_name, 'customer_key' AS column_name, CAST((SELECT count(*) FROM fct_orders x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_key = x.customer_key)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_orders' AS model, 'relationships' AS check_name, 'order_date_key' AS column_name, CAST((SELECT count(*) FROM fct_orders x WHERE x.order_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_dates p WHERE p.date_key = x.order_date_key)) AS BIGINT) AS failures
)
