-- Each set target compared with the campaign's previous set one, found by a separate list of set days per target.
WITH counted AS (
  SELECT * FROM campaign_metrics
  QUALIFY load_date = max(load_date) OVER (PARTITION BY source_suffix, segments_date)
), daily AS (
  SELECT campaign_id, segments_date,
         coalesce(nullif(campaign_target_cpa_target_cpa_micros, 0), nullif(campaign_maximize_conversions_target_cpa_micros, 0)) AS cpa,
         coalesce(nullif(campaign_target_roas_target_roas, 0), nullif(campaign_maximize_conversion_value_target_roas, 0)) AS roas
  FROM counted
  QUALIFY row_number() OVER (PARTITION BY campaign_id, segments_date ORDER BY load_date DESC, source_suffix) = 1
), changes AS (
  SELECT campaign_id, segments_date FROM (
    SELECT *, lag(cpa) OVER (PARTITION BY campaign_id ORDER BY segments_date) AS before FROM daily WHERE cpa IS NOT NULL) WHERE cpa <> before
  UNION
  SELECT campaign_id, segments_date FROM (
    SELECT *, lag(roas) OVER (PARTITION BY campaign_id ORDER BY segments_date) AS before FROM daily WHERE roas IS NOT NULL) WHERE roas <> before
)
SELECT d.campaign_id, count(c.segments_date) AS target_changes_30d, max(c.segments_date) AS last_change_date
FROM daily d LEFT JOIN changes c USING (campaign_id, segments_date)
WHERE segments_date >= DATE '2026-07-01' - 30
GROUP BY d.campaign_id
