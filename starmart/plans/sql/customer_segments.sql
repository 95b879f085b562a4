, buyers AS (
    SELECT customer_key, max(order_date_key) AS last_day, count(*) AS orders, sum(gross_amount_usd) AS revenue_usd
    FROM fct_orders GROUP BY customer_key
)
SELECT customer_key,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue_usd) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM buyers
