-- The rate table as stored.
SELECT date, base_currency, target_currency, rate FROM fx_rates
