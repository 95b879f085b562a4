SELECT 'order_status' AS column_name, order_status AS value, count(*) AS orders
FROM stg_postgres__orders
WHERE order_status NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')
GROUP BY order_status
UNION ALL
SELECT 'currency_code', currency_code, count(*)
FROM stg_postgres__orders
WHERE currency_code NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'CAD')
GROUP BY currency_code
