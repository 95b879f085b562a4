SELECT CAST(year(rate_date) * 100 + month(rate_date) AS INTEGER) AS month, currency,
       avg(rate_to_usd) AS avg_rate, min(rate_to_usd) AS min_rate, max(rate_to_usd) AS max_rate,
       count(DISTINCT rate_date) FILTER (WHERE rate_to_usd IS NOT NULL) AS days_with_rate
FROM int_fx__daily_rates
GROUP BY 1, 2
