SELECT c.cohort_month,
       CAST((m.order_month // 100) * 12 + m.order_month % 100 - ((c.cohort_month // 100) * 12 + c.cohort_month % 100) AS INTEGER) AS months_since,
       count(DISTINCT m.customer_key) AS active_customers,
       max(s.cohort_size) AS cohort_size
FROM (SELECT DISTINCT customer_key, CAST(order_date_key // 100 AS INTEGER) AS order_month FROM fct_orders) m
JOIN (SELECT customer_key, min(CAST(order_date_key // 100 AS INTEGER)) AS cohort_month FROM fct_orders GROUP BY 1) c
  ON c.customer_key = m.customer_key
JOIN (SELECT cohort_month, count(*) AS cohort_size
      FROM (SELECT customer_key, min(CAST(order_date_key // 100 AS INTEGER)) AS cohort_month FROM fct_orders GROUP BY 1)
      GROUP BY 1) s
  ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
