SELECT currency_code, count(*) AS lines, CAST(sum(gross_amount_usd) AS DECIMAL(28, 2)) AS gross_amount_usd
FROM int_order_items__enriched e
WHERE currency_code <> 'USD'
  AND NOT EXISTS (SELECT 1 FROM int_fx__daily_rates r
                  WHERE r.rate_date = e.order_date AND r.currency = e.currency_code AND r.rate_to_usd IS NOT NULL)
GROUP BY currency_code
