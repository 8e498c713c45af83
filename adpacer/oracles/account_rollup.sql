-- Per account spend and top-ranked weekly uplift in EUR.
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
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.costMicros')) AS DOUBLE) END) / 1e6 AS base_cost,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.costMicros')) AS DOUBLE) END) / 1e6 AS potential_cost,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.baseMetrics.conversions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.baseMetrics.conversions')) AS DOUBLE) END) AS base_conversions,
    (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.conversions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.conversions')) AS DOUBLE) END) AS potential_conversions
  FROM imp
), fxr AS (
  SELECT base_currency, rate FROM fx_rates WHERE target_currency = 'EUR'
  QUALIFY row_number() OVER (PARTITION BY base_currency ORDER BY date DESC) = 1
), newest_campaign_stats AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_stats GROUP BY ALL
), counted_campaign_stats AS (
  SELECT x.* FROM campaign_stats x JOIN newest_campaign_stats USING (source_suffix, segments_date, load_date)
), last AS (
  SELECT customer_id, max(segments_date) AS last_date FROM counted_campaign_stats
  WHERE segments_date < DATE '2026-07-01' GROUP BY customer_id
), rolling AS (
  SELECT c.customer_id, c.campaign_id,
    sum(CASE WHEN c.segments_date = l.last_date THEN c.metrics_cost_micros / 1e6 ELSE 0 END) AS yesterday_cost,
    sum(CASE WHEN c.segments_date >= DATE '2026-07-01' - 30 THEN c.metrics_cost_micros / 1e6 ELSE 0 END) AS cost_30d,
    sum(CASE WHEN c.segments_date >= DATE '2026-07-01' - 30 THEN c.metrics_conversions ELSE 0 END) AS conversions_30d,
    sum(CASE WHEN c.segments_date >= DATE '2026-07-01' - 30 THEN c.metrics_conversions_value ELSE 0 END) AS value_30d,
    sum(CASE WHEN c.segments_date >= DATE '2026-07-01' - 30 THEN c.metrics_impressions ELSE 0 END) AS impressions_30d,
    sum(CASE WHEN c.segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN c.metrics_cost_micros / 1e6 ELSE 0 END) AS custom_cost,
    sum(CASE WHEN c.segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN c.metrics_conversions ELSE 0 END) AS custom_conversions,
    sum(CASE WHEN c.segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN c.metrics_conversions_value ELSE 0 END) AS custom_value,
    sum(CASE WHEN c.segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN c.metrics_impressions ELSE 0 END) AS custom_impressions
  FROM counted_campaign_stats c LEFT JOIN last l USING (customer_id)
  WHERE c.segments_date >= DATE '2026-07-01' - 100
  GROUP BY c.customer_id, c.campaign_id
), rr AS (
  SELECT k.*, f.rate, i.potential_cost - i.base_cost AS wci, i.potential_conversions - i.base_conversions AS nwc
  FROM ranked k LEFT JOIN accts a ON a.customer_id = k.account_id
  LEFT JOIN fxr f ON f.base_currency = a.currency_code
  LEFT JOIN impact i USING (recommendation_id)
), per_account AS (
  SELECT account_id, any_value(rate) AS rate,
         sum(CASE WHEN rank = 1 THEN (CASE WHEN CAST(rate AS DOUBLE) <> 0 THEN wci / CAST(rate AS DOUBLE) END) END) AS weekly_cost_increase_eur,
         sum(CASE WHEN rank = 1 THEN nwc END) AS weekly_conversions,
         CAST(sum(CASE WHEN rate IS NULL OR rate = 0 THEN 1 ELSE 0 END) AS BIGINT) AS rows_without_rate
  FROM rr GROUP BY account_id
), camps_of AS (
  SELECT d.account_id, count(*) AS campaigns, sum((CASE WHEN CAST(f.rate AS DOUBLE) <> 0 THEN m.cost_30d / CAST(f.rate AS DOUBLE) END)) AS spend_30d_eur
  FROM (SELECT DISTINCT account_id, campaign_id FROM report) d
  LEFT JOIN rolling m ON m.customer_id = d.account_id AND m.campaign_id = d.campaign_id
  LEFT JOIN accts a ON a.customer_id = d.account_id
  LEFT JOIN fxr f ON f.base_currency = a.currency_code
  GROUP BY d.account_id
), rollup AS (
  SELECT p.account_id, c.campaigns, p.rate, c.spend_30d_eur, p.weekly_cost_increase_eur, p.weekly_conversions,
         p.rows_without_rate
  FROM per_account p JOIN camps_of c USING (account_id)
)
SELECT * FROM rollup
