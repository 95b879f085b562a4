SELECT * FROM stg_api__fx_rates
