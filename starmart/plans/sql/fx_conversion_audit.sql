SELECT currency_code, CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month,
       CASE WHEN currency_code = 'USD' THEN 'base'
            WHEN EXISTS (SELECT 1 FROM stg_api__fx_rates q WHERE q.rate_date = e.order_date
                         AND q.quote_currency = e.currency_code AND q.rate_to_usd IS NOT NULL) THEN 'quoted'
            WHEN EXISTS (SELECT 1 FROM int_fx__daily_rates r WHERE r.rate_date = e.order_date
                         AND r.currency = e.currency_code AND r.rate_to_usd IS NOT NULL) THEN 'carried'
            ELSE 'default' END AS basis,
       count(*) AS lines,
       CAST(sum(gross_amount_usd) AS DECIMAL(28, 2)) AS gross_amount_usd,
       CAST(sum(gross_amount_local) AS DECIMAL(28, 2)) AS gross_amount_local
FROM int_order_items__enriched e
GROUP BY 1, 2, 3
