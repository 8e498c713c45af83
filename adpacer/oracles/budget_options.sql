-- Budget levels of each current recommendation, compared with the level below by a window.
WITH cur AS (
  SELECT recommendation_resource_name AS recommendation_id, string_split(recommendation_campaign, '/')[4] AS campaign_segment, *
  FROM recommendations
  WHERE recommendation_type IN ('CAMPAIGN_BUDGET', 'FORECASTING_CAMPAIGN_BUDGET', 'MARGINAL_ROI_CAMPAIGN_BUDGET', 'MOVE_UNUSED_BUDGET', 'RAISE_TARGET_CPA', 'LOWER_TARGET_ROAS')
    AND load_date >= DATE '2026-07-01' - 30 AND campaign_segment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_segment, recommendation_type
                             ORDER BY load_date DESC, recommendation_id, source_suffix) = 1
), payloads AS (
  SELECT recommendation_id, campaign_segment, 1 AS choice, recommendation_campaign_budget_recommendation AS payload, '$.budgetOptions' AS path FROM cur
  UNION ALL SELECT recommendation_id, campaign_segment, 2, recommendation_forecasting_campaign_budget_recommendation, '$.budgetOptions' FROM cur
  UNION ALL SELECT recommendation_id, campaign_segment, 3, recommendation_marginal_roi_campaign_budget_recommendation, '$.budgetOptions' FROM cur
  UNION ALL SELECT recommendation_id, campaign_segment, 4, recommendation_move_unused_budget_recommendation, '$.budgetRecommendation.budgetOptions' FROM cur
), chosen AS (
  SELECT recommendation_id, campaign_segment, CAST(json_extract(payload, path) AS JSON[]) AS options
  FROM (SELECT * FROM payloads WHERE json_valid(payload))
  WHERE json_type(payload, path) = 'ARRAY' AND json_array_length(payload, path) > 0
  QUALIFY row_number() OVER (PARTITION BY recommendation_id, campaign_segment ORDER BY choice) = 1
), items AS (
  SELECT recommendation_id, campaign_segment, unnest(options) AS o, unnest(range(len(options))) AS position FROM chosen
), levels AS (
  SELECT recommendation_id, campaign_segment, position, TRY_CAST(o ->> '$.budgetAmountMicros' AS DOUBLE) / 1e6 AS amount,
         TRY_CAST(o ->> '$.impact.potentialMetrics.costMicros' AS DOUBLE) / 1e6 AS cost,
         TRY_CAST(o ->> '$.impact.potentialMetrics.clicks' AS DOUBLE) AS clicks
  FROM items WHERE amount IS NOT NULL
), compared AS (
  SELECT l.*, row_number() OVER w AS level, lag(l.cost) OVER w AS cost_below, lag(clicks) OVER w AS clicks_below, base_cost, base_clicks
  FROM levels l JOIN ({recommendation_impact}) USING (recommendation_id)
  WINDOW w AS (PARTITION BY recommendation_id ORDER BY amount, position)
)
SELECT recommendation_id, campaign_segment, CAST(level AS INTEGER) AS level, amount AS daily_budget, cost AS weekly_cost, clicks AS weekly_clicks,
       CASE WHEN level = 1 AND clicks > base_clicks THEN (cost - base_cost) / (clicks - base_clicks)
            WHEN level > 1 AND clicks > clicks_below THEN (cost - cost_below) / (clicks - clicks_below) END AS cost_per_extra_click
FROM compared
