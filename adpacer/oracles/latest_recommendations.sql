-- Newest eligible recommendation per campaign segment and type.
WITH elig AS (
  SELECT *, recommendation_resource_name AS recommendation_id,
         CASE WHEN len(string_split(recommendation_campaign, '/')) >= 4
              THEN string_split(recommendation_campaign, '/')[4] END AS campaign_segment
  FROM recommendations
  WHERE recommendation_type IN ('CAMPAIGN_BUDGET', 'FORECASTING_CAMPAIGN_BUDGET', 'MARGINAL_ROI_CAMPAIGN_BUDGET', 'MOVE_UNUSED_BUDGET', 'RAISE_TARGET_CPA', 'LOWER_TARGET_ROAS') AND load_date >= DATE '2026-07-01' - 30
), cur AS (
  SELECT * FROM elig WHERE campaign_segment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_segment, recommendation_type
                             ORDER BY load_date DESC, recommendation_id, source_suffix) = 1
)
SELECT campaign_segment, recommendation_type, recommendation_id, load_date AS recommendation_date FROM cur
