-- Donor, recipient and amount of each move.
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
), payloads AS (
  SELECT recommendation_id,
    (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_raise_target_cpa_recommendation) THEN recommendation_raise_target_cpa_recommendation END), '$.recommendedTargetMultiplier'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_raise_target_cpa_recommendation) THEN recommendation_raise_target_cpa_recommendation END), '$.recommendedTargetMultiplier')) AS DOUBLE) END) AS cpa_multiplier,
    (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_lower_target_roas_recommendation) THEN recommendation_lower_target_roas_recommendation END), '$.recommendedTargetMultiplier'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_lower_target_roas_recommendation) THEN recommendation_lower_target_roas_recommendation END), '$.recommendedTargetMultiplier')) AS DOUBLE) END) AS roas_multiplier,
    CASE WHEN len(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')) >= 4
              AND regexp_full_match(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')[4], '[0-9]+')
         THEN TRY_CAST(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')[4] AS BIGINT) END AS donor_budget_id
  FROM cur
), rec_budgets AS (
  SELECT recommendation_id,
    coalesce((CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.baseMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.baseMetrics.costMicros')) AS DOUBLE) END) / 7) / 1e6 AS current_budget,
    coalesce((CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.potentialMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.potentialMetrics.costMicros')) AS DOUBLE) END) / 7) / 1e6 AS new_budget
  FROM cur
), lb AS (
  SELECT customer_id, campaign_budget_id AS budget_id, campaign_budget_name AS budget_name,
         campaign_budget_amount_micros / 1e6 AS daily_amount, campaign_budget_delivery_method AS delivery_method,
         campaign_budget_explicitly_shared AS is_shared
  FROM budgets
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_budget_id ORDER BY load_date DESC, source_suffix) = 1
), lp AS (
  SELECT campaign_budget_id AS budget_id, campaign_budget_period AS period FROM budget_settings
  QUALIFY row_number() OVER (PARTITION BY campaign_budget_id ORDER BY load_date DESC, source_suffix) = 1
), cbb AS (
  SELECT customer_id, budget_id, string_agg(campaign_name, ', ' ORDER BY campaign_name) AS names
  FROM camps GROUP BY customer_id, budget_id
), realloc AS (
  SELECT r.recommendation_id, p.donor_budget_id, b.budget_name AS donor_name, lp.period AS donor_period,
         b.delivery_method AS donor_delivery_method, b.is_shared AS donor_is_shared, b.daily_amount AS donor_amount,
         cbb.names AS donor_campaigns, r.account_id, r.campaign_id
  FROM report r
  LEFT JOIN payloads p USING (recommendation_id)
  LEFT JOIN lb b ON b.customer_id = r.account_id AND b.budget_id = p.donor_budget_id
  LEFT JOIN lp ON lp.budget_id = p.donor_budget_id
  LEFT JOIN cbb ON cbb.customer_id = r.account_id AND cbb.budget_id = p.donor_budget_id
  WHERE r.recommendation_type = 'MOVE_UNUSED_BUDGET'
)
SELECT x.recommendation_id, x.account_id, x.campaign_id, c.budget_id AS recipient_budget_id, x.donor_budget_id,
       x.donor_name, x.donor_amount, b.new_budget - b.current_budget AS amount_moved
FROM realloc x
LEFT JOIN camps c ON c.customer_id = x.account_id AND c.campaign_id = x.campaign_id
LEFT JOIN rec_budgets b USING (recommendation_id)
