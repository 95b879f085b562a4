, basket AS (
    SELECT DISTINCT i.order_id, i.product_id FROM stg_postgres__order_items i SEMI JOIN stg_postgres__orders o ON o.order_id = i.order_id
), shared AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id) AS place FROM shared
)
SELECT r.product_id, CAST(place AS INTEGER) AS rank, companion_id, shared_orders,
       shared_orders / (SELECT count(*) FROM basket b WHERE b.product_id = r.product_id) AS share
FROM ranked r WHERE place <= 10
