SELECT * FROM stg_postgres__products
