-- CPA and ROAS of the base and potential forecasts.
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
), imp AS (
  SELECT recommendation_id, CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END AS imp
  FROM cur
), impact AS (
  SELECT recommendation_id,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.costMicros')) AS DOUBLE) END) / 1e6 AS base_cost,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.costMicros')) AS DOUBLE) END) / 1e6 AS potential_cost,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.clicks'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.clicks')) AS DOUBLE) END) AS base_clicks,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.clicks'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.clicks')) AS DOUBLE) END) AS potential_clicks,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.conversions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.conversions')) AS DOUBLE) END) AS base_conversions,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.conversions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.conversions')) AS DOUBLE) END) AS potential_conversions,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.conversionsValue'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.conversionsValue')) AS DOUBLE) END) AS base_value,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.conversionsValue'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.conversionsValue')) AS DOUBLE) END) AS potential_value,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.impressions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.impressions')) AS DOUBLE) END) AS base_impressions,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.impressions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.impressions')) AS DOUBLE) END) AS potential_impressions,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.videoViews'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.videoViews')) AS DOUBLE) END) AS base_video_views,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.videoViews'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.videoViews')) AS DOUBLE) END) AS potential_video_views
  FROM imp
), e AS (
  SELECT recommendation_id,
         (CASE WHEN CAST(base_conversions AS DOUBLE) <> 0 THEN base_cost / CAST(base_conversions AS DOUBLE) END) AS base_cpa,
         (CASE WHEN CAST(potential_conversions AS DOUBLE) <> 0 THEN potential_cost / CAST(potential_conversions AS DOUBLE) END) AS potential_cpa,
         (CASE WHEN CAST(base_cost AS DOUBLE) <> 0 THEN base_value / CAST(base_cost AS DOUBLE) END) AS base_roas,
         (CASE WHEN CAST(potential_cost AS DOUBLE) <> 0 THEN potential_value / CAST(potential_cost AS DOUBLE) END) AS potential_roas
  FROM impact
)
SELECT *, base_cpa - potential_cpa AS cpa_delta, base_roas - potential_roas AS roas_delta FROM e
