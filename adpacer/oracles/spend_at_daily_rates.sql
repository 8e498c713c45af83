-- Daily spend with the newest rate by that day, found by an as-of join over every rate ever fetched.
WITH fetched AS (
  SELECT * FROM ({fx_merge_source}) WHERE target_currency = 'EUR'
  QUALIFY row_number() OVER (PARTITION BY date, base_currency ORDER BY batch_id DESC) = 1
), rates AS (
  SELECT coalesce(f.date, t.date) AS rate_date, coalesce(f.base_currency, t.base_currency) AS currency_code, max(coalesce(f.rate, t.rate)) AS rate
  FROM fx_rates t FULL JOIN fetched f ON t.date = f.date AND t.base_currency = f.base_currency
  WHERE coalesce(t.target_currency, f.target_currency) = 'EUR' GROUP BY ALL
), facts AS (
  SELECT DISTINCT ON (customer_id, campaign_id, segments_date, segments_device, segments_ad_network_type) s.*
  FROM campaign_stats s JOIN (
    SELECT DISTINCT customer_id, segments_date, load_date, source_suffix FROM campaign_stats
    QUALIFY row_number() OVER (PARTITION BY customer_id, segments_date ORDER BY load_date DESC, source_suffix) = 1
  ) USING (customer_id, segments_date, load_date, source_suffix)
), spend AS (
  SELECT customer_id, segments_date, sum(metrics_cost_micros) / 1e6 AS cost FROM facts GROUP BY ALL
), coded AS (SELECT s.*, currency_code FROM spend s LEFT JOIN ({latest_accounts}) USING (customer_id))
SELECT customer_id, segments_date, c.currency_code, cost, rate_date, rate, cost / nullif(rate, 0) AS cost_eur
FROM coded c ASOF LEFT JOIN rates r ON c.currency_code = r.currency_code AND c.segments_date >= r.rate_date
