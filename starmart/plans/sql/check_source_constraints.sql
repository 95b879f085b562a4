SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'raw_customers' AS table_name, 'not_null' AS constraint_type, 'customer_id' AS column_name, CAST((SELECT count(*) FROM raw_customers WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers' AS table_name, 'not_null' AS constraint_type, 'first_name' AS column_name, CAST((SELECT count(*) FROM raw_customers WHERE first_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers' AS table_name, 'not_null' AS constraint_type, 'last_name' AS column_name, CAST((SELECT count(*) FROM raw_customers WHERE last_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers' AS table_name, 'not_null' AS constraint_type, 'email' AS column_name, CAST((SELECT count(*) FROM raw_customers WHERE email IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers' AS table_name, 'not_null' AS constraint_type, 'country' AS column_name, CAST((SELECT count(*) FROM raw_customers WHERE country IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers' AS table_name, 'not_null' AS constraint_type, 'created_at' AS column_name, CAST((SELECT count(*) FROM raw_customers WHERE created_at IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_products' AS table_name, 'not_null' AS constraint_type, 'product_id' AS column_name, CAST((SELECT count(*) FROM raw_products WHERE product_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_products' AS table_name, 'not_null' AS constraint_type, 'product_name' AS column_name, CAST((SELECT count(*) FROM raw_products WHERE product_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_products' AS table_name, 'not_null' AS constraint_type, 'category' AS column_name, CAST((SELECT count(*) FROM raw_products WHERE category IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_products' AS table_name, 'not_null' AS constraint_type, 'price_usd' AS column_name, CAST((SELECT count(*) FROM raw_products WHERE price_usd IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_products' AS table_name, 'not_null' AS constraint_type, 'created_at' AS column_name, CAST((SELECT count(*) FROM raw_products WHERE created_at IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_orders' AS table_name, 'not_null' AS constraint_type, 'order_id' AS column_name, CAST((SELECT count(*) FROM raw_orders WHERE order_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_orders' AS table_name, 'not_null' AS constraint_type, 'customer_id' AS column_name, CAST((SELECT count(*) FROM raw_orders WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_orders' AS table_name, 'not_null' AS constraint_type, 'order_date' AS column_name, CAST((SELECT count(*) FROM raw_orders WHERE order_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_orders' AS table_name, 'not_null' AS constraint_type, 'status' AS column_name, CAST((SELECT count(*) FROM raw_orders WHERE status IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_orders' AS table_name, 'not_null' AS constraint_type, 'currency' AS column_name, CAST((SELECT count(*) FROM raw_orders WHERE currency IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_order_items' AS table_name, 'not_null' AS constraint_type, 'order_item_id' AS column_name, CAST((SELECT count(*) FROM raw_order_items WHERE order_item_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_order_items' AS table_name, 'not_null' AS constraint_type, 'order_id' AS column_name, CAST((SELECT count(*) FROM raw_order_items WHERE order_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_order_items' AS table_name, 'not_null' AS constraint_type, 'product_id' AS column_name, CAST((SELECT count(*) FROM raw_order_items WHERE product_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_order_items' AS table_name, 'not_null' AS constraint_type, 'quantity' AS column_name, CAST((SELECT count(*) FROM raw_order_items WHERE quantity IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_order_items' AS table_name, 'not_null' AS constraint_type, 'unit_price_usd' AS column_name, CAST((SELECT count(*) FROM raw_order_items WHERE unit_price_usd IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers' AS table_name, 'primary_key' AS constraint_type, 'customer_id' AS column_name, CAST(((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) + (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_products' AS table_name, 'primary_key' AS constraint_type, 'product_id' AS column_name, CAST(((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) + (SELECT count(*) FROM raw_products WHERE product_id IS NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_orders' AS table_name, 'primary_key' AS constraint_type, 'order_id' AS column_name, CAST(((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) + (SELECT count(*) FROM raw_orders WHERE order_id IS NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_order_items' AS table_name, 'primary_key' AS constraint_type, 'order_item_id' AS column_name, CAST(((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)) + (SELECT count(*) FROM raw_order_items WHERE order_item_id IS NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_customers' AS table_name, 'unique' AS constraint_type, 'email' AS column_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM raw_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_orders' AS table_name, 'foreign_key' AS constraint_type, 'customer_id' AS column_name, CAST((SELECT count(*) FROM raw_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers p WHERE p.customer_id = x.customer_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_order_items' AS table_name, 'foreign_key' AS constraint_type, 'order_id' AS column_name, CAST((SELECT count(*) FROM raw_order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = x.order_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'raw_order_items' AS table_name, 'foreign_key' AS constraint_type, 'product_id' AS column_name, CAST((SELECT count(*) FROM raw_order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = x.product_id)) AS BIGINT) AS failures
)
