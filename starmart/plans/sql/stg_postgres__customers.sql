SELECT * FROM stg_postgres__customers
