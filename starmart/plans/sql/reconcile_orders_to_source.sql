, source AS (
    SELECT order_id, count(*) AS n, sum(quantity * unit_price_usd) AS amount FROM stg_postgres__order_items GROUP BY order_id
)
SELECT order_id, coalesce(s.n, 0) AS source_lines, coalesce(f.num_line_items, 0) AS fact_lines,
       CAST(coalesce(s.amount, 0) AS DECIMAL(28, 2)) AS source_amount_usd,
       CAST(coalesce(f.gross_amount_usd, 0) AS DECIMAL(28, 2)) AS fact_amount_usd,
       CAST(coalesce(f.gross_amount_usd, 0) - coalesce(s.amount, 0) AS DECIMAL(28, 2)) AS difference_usd
FROM source s FULL JOIN fct_orders f USING (order_id)
WHERE coalesce(s.n, 0) <> coalesce(f.num_line_items, 0) OR coalesce(s.amount, 0) <> coalesce(f.gross_amount_usd, 0)
