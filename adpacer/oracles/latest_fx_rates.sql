-- Newest rate per currency pair.
SELECT base_currency, target_currency, date, rate
FROM fx_rates
QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY date DESC) = 1
