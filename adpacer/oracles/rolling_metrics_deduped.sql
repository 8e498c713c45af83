-- 30-day totals with each fact counted once across shards.
WITH f AS (
  SELECT * FROM campaign_stats WHERE segments_date >= DATE '2026-07-01' - 30
), chosen AS (
  SELECT DISTINCT customer_id, segments_date, load_date, source_suffix FROM f
  QUALIFY row_number() OVER (PARTITION BY customer_id, segments_date ORDER BY load_date DESC, source_suffix) = 1
), kept AS (
  SELECT DISTINCT ON (customer_id, campaign_id, segments_date, segments_device, segments_ad_network_type) f.*
  FROM f JOIN chosen USING (customer_id, segments_date, load_date, source_suffix)
)
SELECT customer_id, campaign_id, sum(metrics_cost_micros) / 1e6 AS cost_30d, sum(metrics_conversions) AS conversions_30d,
       sum(metrics_conversions_value) AS value_30d, CAST(sum(metrics_impressions) AS BIGINT) AS impressions_30d
FROM kept GROUP BY customer_id, campaign_id
