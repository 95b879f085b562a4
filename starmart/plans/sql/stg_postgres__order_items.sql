SELECT * FROM stg_postgres__order_items
