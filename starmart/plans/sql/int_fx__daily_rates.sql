SELECT * FROM int_fx__daily_rates
