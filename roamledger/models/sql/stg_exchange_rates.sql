SELECT currency, TRY_CAST(usd_rate::VARCHAR AS DECIMAL(18, 9)) AS usd_rate FROM raw_exchange_rates
