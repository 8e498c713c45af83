-- Range totals per account, divided by the newest rate that each currency's own fetches left in its table.
WITH fx_batches AS (SELECT * FROM fx_currency_batches),
merged AS (SELECT * FROM ({fx_merge_source})),
last_fetch AS (
  SELECT b.base_currency AS target_currency, max(b.batch_id) AS last_batch,
         CAST(timezone('UTC', max_by(fetched_at, b.batch_id)) AS DATE) AS last_day
  FROM fx_currency_batches b WHERE batch_id IN (SELECT batch_id FROM merged) GROUP BY ALL
), kept AS (
  SELECT m.* FROM (
    SELECT * FROM merged QUALIFY row_number() OVER (PARTITION BY target_currency, date, base_currency ORDER BY batch_id DESC) = 1
  ) m JOIN last_fetch USING (target_currency) WHERE batch_id = last_batch OR date >= last_day - 30
), newest AS (
  SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY target_currency, base_currency ORDER BY date DESC) = 1
), totals AS (
  SELECT customer_id,
         sum(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 61 AND DATE '2026-07-01' - 31 THEN metrics_cost_micros ELSE 0 END) / 1e6 AS cost,
         sum(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 61 AND DATE '2026-07-01' - 31 THEN metrics_conversions_value ELSE 0 END) AS value
  FROM (SELECT * FROM campaign_stats QUALIFY load_date = max(load_date) OVER (PARTITION BY source_suffix, segments_date))
  WHERE segments_date >= DATE '2026-07-01' - 100 GROUP BY ALL
)
SELECT c.reporting_currency, a.customer_id, a.currency_code, n.date AS rate_date, rate, cost / nullif(rate, 0) AS spend,
       value / nullif(rate, 0) AS conversion_value
FROM ({latest_accounts}) a CROSS JOIN (SELECT unnest(['EUR', 'USD', 'GBP']) AS reporting_currency) c
LEFT JOIN newest n ON n.target_currency = c.reporting_currency AND n.base_currency = a.currency_code
LEFT JOIN totals t ON t.customer_id = a.customer_id
