SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS created_month, country_code, count(*) AS customers
FROM dim_customers
GROUP BY 1, 2
