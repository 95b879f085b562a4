SELECT CAST(f.order_date_key // 100 AS INTEGER) AS order_month, p.category, count(*) AS lines,
       count(*) FILTER (WHERE f.order_status = 'returned') AS returned_lines,
       count(*) FILTER (WHERE f.order_status = 'cancelled') AS cancelled_lines,
       CAST(count(*) FILTER (WHERE f.order_status = 'returned') AS DOUBLE) / count(*) AS return_rate,
       CAST(count(*) FILTER (WHERE f.order_status = 'cancelled') AS DOUBLE) / count(*) AS cancel_rate,
       CAST(coalesce(sum(f.gross_amount_usd) FILTER (WHERE f.order_status = 'returned'), 0) AS DECIMAL(38, 2)) AS returned_usd
FROM fct_order_items f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY 1, 2
