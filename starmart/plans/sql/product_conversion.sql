, viewed AS (
    SELECT p.product_id, count(DISTINCT e.session_id) AS viewing_sessions,
           count(DISTINCT e.session_id) FILTER (e.event_type = 'add_to_cart') AS carting_sessions
    FROM stg_postgres__products p JOIN stg_s3__web_events e
      ON split_part(split_part(e.page_url, '#', 1), '?', 1) = '/p/' || p.product_id GROUP BY ALL
), sold AS (
    SELECT product_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(quantity * unit_price_usd) AS revenue_usd
    FROM stg_postgres__order_items WHERE order_id IN (SELECT order_id FROM stg_postgres__orders) GROUP BY product_id
)
SELECT product_id, coalesce(viewing_sessions, 0) AS viewing_sessions, coalesce(carting_sessions, 0) AS carting_sessions,
       carting_sessions / nullif(viewing_sessions, 0) AS cart_rate, coalesce(orders, 0) AS orders,
       CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(revenue_usd, 0) AS DECIMAL(38, 2)) AS revenue_usd
FROM stg_postgres__products LEFT JOIN viewed USING (product_id) LEFT JOIN sold USING (product_id)
