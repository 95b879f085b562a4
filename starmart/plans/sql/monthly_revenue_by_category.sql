SELECT CAST(f.order_date_key // 100 AS INTEGER) AS order_month, p.category, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.gross_amount_usd) AS DECIMAL(38, 2)) AS gross_amount_usd
FROM fct_order_items f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY 1, 2
