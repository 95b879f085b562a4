SELECT order_item_id, order_id, product_id, quantity, unit_price_usd
FROM stg_postgres__order_items i
WHERE NOT EXISTS (SELECT 1 FROM stg_postgres__orders o WHERE o.order_id = i.order_id)
