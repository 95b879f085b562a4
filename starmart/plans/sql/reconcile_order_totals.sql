SELECT o.order_id, CAST(round(o.gross_amount_usd, 2) AS DECIMAL(28, 2)) AS order_total,
       CAST(round(i.items_total, 2) AS DECIMAL(28, 2)) AS items_total
FROM fct_orders o
JOIN (SELECT order_id, sum(gross_amount_usd) AS items_total FROM fct_order_items GROUP BY order_id) i
  ON i.order_id = o.order_id
WHERE abs(round(o.gross_amount_usd, 2) - round(i.items_total, 2)) > 0.01
