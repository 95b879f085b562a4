SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'stg_postgres__customers' AS model, 'unique' AS check_name, 'customer_id' AS column_name, CAST((SELECT count(*) FROM (SELECT customer_id FROM stg_postgres__customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__customers' AS model, 'not_null' AS check_name, 'customer_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__customers WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__customers' AS model, 'not_null' AS check_name, 'email' AS column_name, CAST((SELECT count(*) FROM stg_postgres__customers WHERE email IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__products' AS model, 'unique' AS check_name, 'product_id' AS column_name, CAST((SELECT count(*) FROM (SELECT product_id FROM stg_postgres__products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__products' AS model, 'not_null' AS check_name, 'product_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__products WHERE product_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__products' AS model, 'not_null' AS check_name, 'list_price_usd' AS column_name, CAST((SELECT count(*) FROM stg_postgres__products WHERE list_price_usd IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__orders' AS model, 'unique' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_id FROM stg_postgres__orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__orders' AS model, 'not_null' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__orders WHERE order_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__orders' AS model, 'not_null' AS check_name, 'customer_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__orders WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__orders' AS model, 'relationships' AS check_name, 'customer_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_postgres__customers p WHERE p.customer_id = x.customer_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__orders' AS model, 'accepted_values' AS check_name, 'order_status' AS column_name, CAST((SELECT count(DISTINCT order_status) FROM stg_postgres__orders WHERE order_status IS NOT NULL AND order_status NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__order_items' AS model, 'unique' AS check_name, 'order_item_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_item_id FROM stg_postgres__order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__order_items' AS model, 'not_null' AS check_name, 'order_item_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__order_items WHERE order_item_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__order_items' AS model, 'not_null' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__order_items WHERE order_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__order_items' AS model, 'relationships' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_postgres__orders p WHERE p.order_id = x.order_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_postgres__order_items' AS model, 'relationships' AS check_name, 'product_id' AS column_name, CAST((SELECT count(*) FROM stg_postgres__order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_postgres__products p WHERE p.product_id = x.product_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_s3__web_events' AS model, 'unique' AS check_name, 'event_id' AS column_name, CAST((SELECT count(*) FROM (SELECT event_id FROM stg_s3__web_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_s3__web_events' AS model, 'not_null' AS check_name, 'event_id' AS column_name, CAST((SELECT count(*) FROM stg_s3__web_events WHERE event_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_s3__marketing_spend' AS model, 'not_null' AS check_name, 'channel' AS column_name, CAST((SELECT count(*) FROM stg_s3__marketing_spend WHERE channel IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_api__fx_rates' AS model, 'not_null' AS check_name, 'rate_to_usd' AS column_name, CAST((SELECT count(*) FROM stg_api__fx_rates WHERE rate_to_usd IS NULL) AS BIGINT) AS failures
)
