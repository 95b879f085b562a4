SELECT num_line_items, count(*) AS orders, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(gross_amount_usd) AS DECIMAL(38, 2)) AS gross_amount_usd
FROM fct_orders
GROUP BY num_line_items
