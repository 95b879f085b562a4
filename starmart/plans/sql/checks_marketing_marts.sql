SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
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
)
