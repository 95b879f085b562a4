SELECT rate_date, quote_currency, count(*) AS quotes, min(rate_to_usd) AS min_rate, max(rate_to_usd) AS max_rate
FROM stg_api__fx_rates
GROUP BY rate_date, quote_currency
HAVING count(*) > 1
