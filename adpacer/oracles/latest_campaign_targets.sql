-- Targets from each campaign's newest day that sets any target (latest deliveries only).
WITH newest AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_metrics GROUP BY ALL
), counted AS (
  SELECT m.* FROM campaign_metrics m JOIN newest USING (source_suffix, segments_date, load_date)
), t AS (
  SELECT campaign_id, segments_date,
         coalesce(nullif(campaign_target_cpa_target_cpa_micros, 0),
                  nullif(campaign_maximize_conversions_target_cpa_micros, 0)) / 1e6 AS target_cpa,
         coalesce(nullif(campaign_target_roas_target_roas, 0),
                  nullif(campaign_maximize_conversion_value_target_roas, 0)) AS target_roas
  FROM counted
)
SELECT campaign_id, segments_date AS target_date, target_cpa, target_roas
FROM t
WHERE target_cpa IS NOT NULL OR target_roas IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign_id
                           ORDER BY segments_date DESC, target_cpa DESC NULLS LAST, target_roas DESC NULLS LAST) = 1
