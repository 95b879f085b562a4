SELECT rate_date, base_currency, currency, rate_to_usd FROM flat_rates
