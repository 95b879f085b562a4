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
UNION ALL
SELECT 'int_fx__daily_rates' AS model, 'not_null' AS check_name, 'rate_to_usd' AS column_name, CAST((SELECT count(*) FROM int_fx__daily_rates WHERE rate_to_usd IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'int_order_items__enriched' AS model, 'unique' AS check_name, 'order_item_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_item_id FROM int_order_items__enriched WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'int_order_items__enriched' AS model, 'not_null' AS check_name, 'order_item_id' AS column_name, CAST((SELECT count(*) FROM int_order_items__enriched WHERE order_item_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'int_order_items__enriched' AS model, 'not_null' AS check_name, 'gross_amount_usd' AS column_name, CAST((SELECT count(*) FROM int_order_items__enriched WHERE gross_amount_usd IS NULL) AS BIGINT) AS failures
UNION ALL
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
UNION ALL
SELECT 'dim_channels' AS model, 'unique' AS check_name, 'channel_key' AS column_name, CAST((SELECT count(*) FROM (SELECT channel_key FROM dim_channels WHERE channel_key IS NOT NULL GROUP BY channel_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_channels' AS model, 'not_null' AS check_name, 'channel_key' AS column_name, CAST((SELECT count(*) FROM dim_channels WHERE channel_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_channels' AS model, 'unique' AS check_name, 'channel_name' AS column_name, CAST((SELECT count(*) FROM (SELECT channel_name FROM dim_channels WHERE channel_name IS NOT NULL GROUP BY channel_name HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'dim_channels' AS model, 'not_null' AS check_name, 'channel_name' AS column_name, CAST((SELECT count(*) FROM dim_channels WHERE channel_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_marketing_spend' AS model, 'unique' AS check_name, 'marketing_spend_key' AS column_name, CAST((SELECT count(*) FROM (SELECT marketing_spend_key FROM fct_marketing_spend WHERE marketing_spend_key IS NOT NULL GROUP BY marketing_spend_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_marketing_spend' AS model, 'not_null' AS check_name, 'marketing_spend_key' AS column_name, CAST((SELECT count(*) FROM fct_marketing_spend WHERE marketing_spend_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_marketing_spend' AS model, 'relationships' AS check_name, 'channel_key' AS column_name, CAST((SELECT count(*) FROM fct_marketing_spend x WHERE x.channel_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_channels p WHERE p.channel_key = x.channel_key)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_marketing_spend' AS model, 'relationships' AS check_name, 'spend_date_key' AS column_name, CAST((SELECT count(*) FROM fct_marketing_spend x WHERE x.spend_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_dates p WHERE p.date_key = x.spend_date_key)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_web_events' AS model, 'unique' AS check_name, 'event_id' AS column_name, CAST((SELECT count(*) FROM (SELECT event_id FROM fct_web_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_web_events' AS model, 'not_null' AS check_name, 'event_id' AS column_name, CAST((SELECT count(*) FROM fct_web_events WHERE event_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_web_events' AS model, 'relationships' AS check_name, 'customer_key' AS column_name, CAST((SELECT count(*) FROM fct_web_events x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_key = x.customer_key)) AS BIGINT) AS failures
UNION ALL
SELECT 'fct_orders' AS model, 'reconcile_totals' AS check_name, 'gross_amount_usd' AS column_name, CAST((SELECT count(*) FROM fct_orders o JOIN (SELECT order_id, sum(gross_amount_usd) AS s FROM fct_order_items GROUP BY order_id) i ON i.order_id = o.order_id WHERE abs(round(o.gross_amount_usd, 2) - round(i.s, 2)) > 0.01) AS BIGINT) AS failures
)
