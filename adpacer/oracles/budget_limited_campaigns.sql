-- Best-ranked budget recommendation per campaign with weekly uplift.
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
),
camps AS (
  SELECT customer_id, campaign_id, campaign_name, campaign_bidding_strategy,
         CASE WHEN regexp_full_match(split_part(campaign_campaign_budget, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_campaign_budget, '/', 4) AS BIGINT) END AS budget_id,
         CASE WHEN regexp_full_match(split_part(campaign_bidding_strategy, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_bidding_strategy, '/', 4) AS BIGINT) END AS strategy_id
  FROM campaigns
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY load_date DESC, source_suffix) = 1
),
accts AS (
  SELECT customer_id, customer_descriptive_name AS account_name, customer_currency_code AS currency_code,
         source_suffix AS manager_id
  FROM accounts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC, source_suffix) = 1
), matched AS (
  SELECT cur.recommendation_id, cur.recommendation_type, cur.load_date AS recommendation_date,
         c.customer_id AS account_id, c.campaign_id, c.campaign_name
  FROM cur JOIN camps c ON cur.campaign_segment = CAST(c.campaign_id AS VARCHAR)
  QUALIFY row_number() OVER (PARTITION BY cur.recommendation_id ORDER BY c.customer_id, c.campaign_id) = 1
), report AS (
  SELECT m.*, a.account_name, a.manager_id, TIMESTAMP '2026-07-01 05:00:00' AS run_ts
  FROM matched m LEFT JOIN accts a ON a.customer_id = m.account_id
), rec_budgets AS (
  SELECT recommendation_id,
    coalesce((CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.baseMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.baseMetrics.costMicros')) AS DOUBLE) END) / 7) / 1e6 AS current_budget,
    coalesce((CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.potentialMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.potentialMetrics.costMicros')) AS DOUBLE) END) / 7) / 1e6 AS new_budget
  FROM cur
), ranked AS (
  SELECT r.*, b.current_budget, b.new_budget,
         row_number() OVER (PARTITION BY r.campaign_id
                            ORDER BY (b.new_budget IS NOT NULL) DESC, r.recommendation_date DESC,
                                     r.recommendation_type, r.recommendation_id) AS rank
  FROM report r LEFT JOIN rec_budgets b USING (recommendation_id)
), imp AS (
  SELECT recommendation_id, CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END AS imp FROM cur
), impact AS (
  SELECT recommendation_id,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.conversions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.conversions')) AS DOUBLE) END) AS base_conversions,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.conversions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.conversions')) AS DOUBLE) END) AS potential_conversions,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.conversionsValue'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.conversionsValue')) AS DOUBLE) END) AS base_value,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.conversionsValue'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.conversionsValue')) AS DOUBLE) END) AS potential_value
  FROM imp
), newest_campaign_metrics AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_metrics GROUP BY ALL
), counted_campaign_metrics AS (
  SELECT x.* FROM campaign_metrics x JOIN newest_campaign_metrics USING (source_suffix, segments_date, load_date)
), bl AS (
  SELECT campaign_id,
         avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_search_budget_lost_impression_share END) AS budget_lost_30d
  FROM counted_campaign_metrics WHERE segments_date >= DATE '2026-07-01' - 100 GROUP BY campaign_id
), best AS (
  SELECT * FROM ranked
  WHERE recommendation_type IN ('CAMPAIGN_BUDGET', 'FORECASTING_CAMPAIGN_BUDGET', 'MARGINAL_ROI_CAMPAIGN_BUDGET')
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY rank, recommendation_id) = 1
)
SELECT best.campaign_id, best.account_id, best.recommendation_id, best.recommendation_type,
       best.current_budget, best.new_budget,
       i.potential_conversions - i.base_conversions AS conversion_uplift,
       i.potential_value - i.base_value AS value_uplift,
       bl.budget_lost_30d
FROM best LEFT JOIN impact i USING (recommendation_id) LEFT JOIN bl USING (campaign_id)
