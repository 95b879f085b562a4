-- Shared staging steps, written independently in DuckDB's dialect, that
-- every statement in this folder starts from.
WITH
raw_docs AS (
    SELECT payload_id, TRY_CAST(body AS JSON) AS doc FROM fx_payloads
),
raw_days AS (
    SELECT d.payload_id, coalesce(d.doc ->> 'base', 'USD') AS base_currency,
           e.key AS rate_date, e.value AS day_json
    FROM raw_docs d, json_each(d.doc -> 'rates') e
    WHERE json_type(d.doc -> 'rates') = 'OBJECT'
),
raw_quotes AS (
    SELECT d.payload_id, d.base_currency, d.rate_date, q.key AS currency, q.value AS rate_json
    FROM raw_days d, json_each(d.day_json) q
    WHERE json_type(d.day_json) = 'OBJECT'
),
bad_docs AS (
    SELECT payload_id FROM raw_days WHERE json_type(day_json) <> 'OBJECT'
    UNION
    SELECT payload_id FROM raw_quotes WHERE json_type(rate_json) NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
    UNION
    SELECT payload_id FROM raw_docs
    WHERE doc IS NULL OR (json_type(doc -> 'rates') IS NOT NULL AND json_type(doc -> 'rates') NOT IN ('OBJECT', 'NULL'))
),
flat_quotes AS (
    SELECT rate_date, base_currency, currency, CAST(rate_json AS DOUBLE) AS rate_to_usd
    FROM raw_quotes WHERE payload_id NOT IN (SELECT payload_id FROM bad_docs)
),
flat_rates AS (
    SELECT * FROM flat_quotes
    UNION ALL
    SELECT * FROM (VALUES ('2025-01-01', 'USD', 'EUR', 0.92), ('2025-01-01', 'USD', 'GBP', 0.79),
                          ('2025-01-01', 'USD', 'JPY', 157.0), ('2025-01-01', 'USD', 'CAD', 1.44))
           AS f(rate_date, base_currency, currency, rate_to_usd)
    WHERE NOT EXISTS (SELECT 1 FROM flat_quotes)
),
stg_postgres__customers AS (
    SELECT customer_id,
           list_aggregate(list_transform(range(1, length(first_name) + 1), lambda i:
               CASE WHEN i = 1 OR regexp_matches(substr(first_name, i - 1, 1), '^[\s\x{00A0}\x{2007}\x{202F}-]$')
                    THEN upper(substr(first_name, i, 1)) ELSE lower(substr(first_name, i, 1)) END), 'string_agg', '') AS first_name,
           list_aggregate(list_transform(range(1, length(last_name) + 1), lambda i:
               CASE WHEN i = 1 OR regexp_matches(substr(last_name, i - 1, 1), '^[\s\x{00A0}\x{2007}\x{202F}-]$')
                    THEN upper(substr(last_name, i, 1)) ELSE lower(substr(last_name, i, 1)) END), 'string_agg', '') AS last_name,
           lower(email) AS email, upper(country) AS country_code,
           TRY_CAST(created_at AS TIMESTAMP) AS created_at
    FROM raw_customers
),
stg_postgres__products AS (
    SELECT product_id, product_name, category, CAST(price_usd AS DECIMAL(10, 2)) AS list_price_usd,
           TRY_CAST(created_at AS TIMESTAMP) AS created_at
    FROM raw_products
),
stg_postgres__orders AS (
    SELECT order_id, customer_id, TRY_CAST(order_date AS TIMESTAMP) AS ordered_at,
           CAST(TRY_CAST(order_date AS TIMESTAMP) AS DATE) AS order_date,
           lower(status) AS order_status, upper(currency) AS currency_code
    FROM raw_orders
),
stg_postgres__order_items AS (
    SELECT order_item_id, order_id, product_id, CAST(quantity AS BIGINT) AS quantity,
           CAST(unit_price_usd AS DECIMAL(10, 2)) AS unit_price_usd
    FROM raw_order_items
),
stg_s3__web_events AS (
    SELECT event_id, session_id,
           CAST(round(CAST(customer_id AS DECIMAL(38, 6)), 0) AS BIGINT) AS customer_id,
           lower(event_type) AS event_type, page_url,
           CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(replace(event_timestamp, 'T', ' ') AS TIMESTAMP) END AS event_at
    FROM raw_web_events
),
stg_s3__marketing_spend AS (
    SELECT TRY_CAST(spend_date AS DATE) AS spend_date, lower(channel) AS channel, campaign,
           CAST(round(CAST(CAST(spend_usd AS VARCHAR) AS DECIMAL(20, 6)), 2) AS DECIMAL(12, 2)) AS spend_usd,
           CAST(impressions AS BIGINT) AS impressions,
           CAST(round(CAST(CAST(clicks AS VARCHAR) AS DECIMAL(20, 6)), 0) AS BIGINT) AS clicks
    FROM raw_marketing_spend
),
stg_api__fx_rates AS (
    SELECT TRY_CAST(rate_date AS DATE) AS rate_date, upper(base_currency) AS base_currency,
           upper(currency) AS quote_currency, CAST(rate_to_usd AS DOUBLE) AS rate_to_usd
    FROM flat_rates
),
calendar AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM range(DATE '2024-12-31', DATE '2026-01-03', INTERVAL 1 DAY) AS t(d)
),
fx_grid AS (
    SELECT c.date_day AS rate_date, k.currency
    FROM calendar c, (SELECT DISTINCT quote_currency AS currency FROM stg_api__fx_rates
                      UNION SELECT 'USD') k
),
fx_joined AS (
    SELECT g.rate_date, g.currency, q.rate_to_usd AS quoted
    FROM fx_grid g LEFT JOIN stg_api__fx_rates q ON q.rate_date = g.rate_date AND q.quote_currency = g.currency
),
int_fx__daily_rates AS (
    SELECT rate_date, currency,
           CASE WHEN currency = 'USD' THEN 1.0
                ELSE last_value(quoted IGNORE NULLS) OVER (PARTITION BY currency ORDER BY rate_date, quoted IS NULL, quoted
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS rate_to_usd
    FROM fx_joined
),
int_order_items__enriched AS (
    SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id, o.order_date, o.ordered_at,
           o.order_status, o.currency_code, i.quantity, i.unit_price_usd,
           CAST(round(i.quantity * i.unit_price_usd, 2) AS DECIMAL(18, 2)) AS gross_amount_usd,
           coalesce(r.rate_to_usd, 1.0) AS fx_rate,
           CAST(round(CAST(round(i.quantity * i.unit_price_usd, 2) AS DECIMAL(20, 2))
                      * CAST(coalesce(r.rate_to_usd, 1.0) AS DECIMAL(18, 8)), 2) AS DECIMAL(18, 2)) AS gross_amount_local
    FROM stg_postgres__order_items i
    JOIN stg_postgres__orders o ON o.order_id = i.order_id
    LEFT JOIN int_fx__daily_rates r ON r.rate_date = o.order_date AND r.currency = o.currency_code
),
dim_customers AS (
    SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS customer_key,
           customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
           email, country_code, created_at
    FROM stg_postgres__customers
),
dim_products AS (
    SELECT md5(coalesce(CAST(product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS product_key,
           product_id, product_name, category, list_price_usd, created_at
    FROM stg_postgres__products
),
dim_dates AS (
    SELECT CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_key, date_day,
           CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
           CAST(month(date_day) AS INTEGER) AS month, strftime(date_day, '%b') AS month_name,
           CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
           strftime(date_day, '%a') AS day_name, dayofweek(date_day) IN (0, 6) AS is_weekend
    FROM calendar
),
dim_channels AS (
    SELECT md5(coalesce(channel, '_dbt_utils_surrogate_key_null_')) AS channel_key, channel AS channel_name
    FROM (SELECT DISTINCT channel FROM stg_s3__marketing_spend)
),
fct_order_items AS (
    SELECT md5(coalesce(CAST(order_item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_item_key,
           order_item_id, order_id,
           md5(coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS customer_key,
           md5(coalesce(CAST(product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS product_key,
           CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
           order_status, currency_code, quantity, unit_price_usd, gross_amount_usd, fx_rate, gross_amount_local
    FROM int_order_items__enriched
),
fct_orders AS (
    SELECT md5(coalesce(CAST(order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_key,
           order_id,
           md5(coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS customer_key,
           CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
           order_status, currency_code,
           CAST(count(*) AS BIGINT) AS num_line_items, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum(gross_amount_usd) AS DECIMAL(28, 2)) AS gross_amount_usd,
           CAST(sum(gross_amount_local) AS DECIMAL(28, 2)) AS gross_amount_local
    FROM int_order_items__enriched
    GROUP BY order_id, customer_id, order_date, order_status, currency_code
),
fct_marketing_spend AS (
    SELECT md5(coalesce(CAST(spend_date AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
               || coalesce(channel, '_dbt_utils_surrogate_key_null_')) AS marketing_spend_key,
           md5(coalesce(channel, '_dbt_utils_surrogate_key_null_')) AS channel_key,
           CAST(strftime(spend_date, '%Y%m%d') AS INTEGER) AS spend_date_key,
           spend_date, campaign, spend_usd, impressions, clicks,
           CAST(CASE WHEN clicks > 0 THEN
                    CASE WHEN spend_usd IS NOT NULL THEN
                        ((2 * CAST(spend_usd * 100 AS HUGEINT) + clicks) // (2 * clicks)) * 0.01 END
                ELSE 0 END AS DECIMAL(12, 2)) AS cost_per_click
    FROM stg_s3__marketing_spend
),
fct_web_events AS (
    SELECT event_id, session_id,
           CASE WHEN customer_id IS NOT NULL THEN md5(CAST(customer_id AS VARCHAR)) END AS customer_key,
           CAST(strftime(event_at, '%Y%m%d') AS INTEGER) AS event_date_key,
           event_type, page_url, event_at
    FROM stg_s3__web_events
)
