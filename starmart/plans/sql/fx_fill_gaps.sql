SELECT currency,
       count(*) FILTER (WHERE quoted) AS quoted_days,
       count(*) FILTER (WHERE NOT quoted AND has_rate) AS filled_days,
       count(*) FILTER (WHERE NOT has_rate) AS null_days
FROM (
    SELECT r.rate_date, r.currency, bool_or(r.rate_to_usd IS NOT NULL) AS has_rate,
           EXISTS (SELECT 1 FROM stg_api__fx_rates q WHERE q.rate_date = r.rate_date
                   AND q.quote_currency = r.currency AND q.rate_to_usd IS NOT NULL) AS quoted
    FROM int_fx__daily_rates r
    WHERE r.currency <> 'USD'
    GROUP BY r.rate_date, r.currency
)
GROUP BY currency
