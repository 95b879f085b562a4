SELECT * FROM stg_postgres__orders
