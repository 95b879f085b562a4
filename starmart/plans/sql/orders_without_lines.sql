SELECT order_id, customer_id, order_date, order_status, currency_code
FROM stg_postgres__orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_postgres__order_items i WHERE i.order_id = o.order_id)
