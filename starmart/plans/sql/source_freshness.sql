SELECT source_table, max_loaded_at, age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error' WHEN age_seconds <= 86400 THEN 'pass'
            WHEN age_seconds <= 172800 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT source_table, max_loaded_at,
           (epoch_us(TIMESTAMP '2026-01-03 12:00:00') - epoch_us(max_loaded_at)) // 1000000 AS age_seconds
    FROM (
        SELECT 'raw_customers' AS source_table, max(TRY_CAST(_loaded_at AS TIMESTAMP)) AS max_loaded_at FROM raw_customers
        UNION ALL SELECT 'raw_products', max(TRY_CAST(_loaded_at AS TIMESTAMP)) FROM raw_products
        UNION ALL SELECT 'raw_orders', max(TRY_CAST(_loaded_at AS TIMESTAMP)) FROM raw_orders
        UNION ALL SELECT 'raw_order_items', max(TRY_CAST(_loaded_at AS TIMESTAMP)) FROM raw_order_items
        UNION ALL SELECT 'raw_web_events', max(TRY_CAST(_loaded_at AS TIMESTAMP)) FROM raw_web_events
        UNION ALL SELECT 'raw_marketing_spend', max(TRY_CAST(_loaded_at AS TIMESTAMP)) FROM raw_marketing_spend
        UNION ALL SELECT 'fx_payloads', max(TRY_CAST(_loaded_at AS TIMESTAMP)) FROM fx_payloads
    )
)
