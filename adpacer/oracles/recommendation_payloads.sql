-- Target multipliers and donor budget id of each current recommendation.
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
), payloads AS (
  SELECT recommendation_id,
    (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_raise_target_cpa_recommendation) THEN recommendation_raise_target_cpa_recommendation END), '$.recommendedTargetMultiplier'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_raise_target_cpa_recommendation) THEN recommendation_raise_target_cpa_recommendation END), '$.recommendedTargetMultiplier')) AS DOUBLE) END) AS cpa_multiplier,
    (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_lower_target_roas_recommendation) THEN recommendation_lower_target_roas_recommendation END), '$.recommendedTargetMultiplier'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_lower_target_roas_recommendation) THEN recommendation_lower_target_roas_recommendation END), '$.recommendedTargetMultiplier')) AS DOUBLE) END) AS roas_multiplier,
    CASE WHEN len(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')) >= 4
              AND regexp_full_match(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')[4], '[0-9]+')
         THEN TRY_CAST(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')[4] AS BIGINT) END AS donor_budget_id
  FROM cur
)
SELECT * FROM payloads
