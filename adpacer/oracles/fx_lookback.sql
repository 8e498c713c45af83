-- Lookback of the next rate fetch.
SELECT count(*) AS row_count,
       CAST(CASE WHEN count(*) = 0 THEN 30 ELSE 3 END AS INTEGER) AS lookback_days,
       DATE '2026-07-01' - CAST(CASE WHEN count(*) = 0 THEN 30 ELSE 3 END AS INTEGER) AS start_date
FROM fx_rates
