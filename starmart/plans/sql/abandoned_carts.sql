, carted AS (
    SELECT e.customer_id, p.product_id, any_value(p.product_name) AS product_name, max(e.event_at) AS carted_at
    FROM stg_postgres__products p JOIN stg_s3__web_events e
      ON split_part(split_part(e.page_url, '#', 1), '?', 1) = '/p/' || p.product_id
    WHERE e.event_type = 'add_to_cart' AND e.event_at IS NOT NULL GROUP BY e.customer_id, p.product_id
)
SELECT customer_id, c.product_id, email, product_name, carted_at
FROM carted c JOIN stg_postgres__customers USING (customer_id)
WHERE NOT EXISTS (
    SELECT 1 FROM stg_postgres__orders o JOIN stg_postgres__order_items i USING (order_id)
    WHERE o.customer_id = c.customer_id AND i.product_id = c.product_id AND o.ordered_at >= c.carted_at
)
