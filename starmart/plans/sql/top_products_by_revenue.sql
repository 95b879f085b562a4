SELECT CAST(t.rank AS INTEGER) AS rank, t.product_key, p.product_id, p.product_name, p.category, t.lines, t.revenue
FROM (
    SELECT product_key, CAST(sum(gross_amount_usd) AS DECIMAL(38, 2)) AS revenue, count(*) AS lines,
           row_number() OVER (ORDER BY sum(gross_amount_usd) DESC, product_key) AS rank
    FROM fct_order_items GROUP BY product_key
) t LEFT JOIN dim_products p ON p.product_key = t.product_key
WHERE t.rank <= 10
