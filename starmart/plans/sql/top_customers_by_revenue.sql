SELECT CAST(t.rank AS INTEGER) AS rank, t.customer_key, c.customer_id, c.full_name, c.country_code, t.orders, t.revenue
FROM (
    SELECT customer_key, count(*) AS orders, CAST(sum(gross_amount_usd) AS DECIMAL(38, 2)) AS revenue,
           row_number() OVER (ORDER BY sum(gross_amount_usd) DESC, customer_key) AS rank
    FROM fct_orders GROUP BY customer_key
) t LEFT JOIN dim_customers c ON c.customer_key = t.customer_key
WHERE t.rank <= 100
