-- Raises matched with the report of the last day at the old amount; one campaign's facts at a time, by date range.
WITH amounts AS (
  SELECT customer_id, campaign_budget_id AS budget_id, load_date, campaign_budget_amount_micros AS amount FROM budgets
  WHERE amount IS NOT NULL AND budget_id IS NOT NULL AND load_date <= DATE '2026-06-30'
  QUALIFY row_number() OVER (PARTITION BY customer_id, budget_id, load_date ORDER BY source_suffix, amount) = 1
), changes AS (
  SELECT customer_id, budget_id, load_date AS changed_on, amount, lag(amount) OVER w AS before, lag(load_date) OVER w AS eve
  FROM amounts WINDOW w AS (PARTITION BY customer_id, budget_id ORDER BY load_date)
), suggested AS (
  SELECT c.*, k.campaign_id, h.* EXCLUDE (campaign_id)
  FROM changes c JOIN ({latest_campaigns}) k USING (customer_id, budget_id)
  JOIN ({report_history}) h ON h.campaign_id = k.campaign_id AND run_date = eve
  WHERE amount > before AND recommendation_type NOT IN ('RAISE_TARGET_CPA', 'LOWER_TARGET_ROAS')
  QUALIFY row_number() OVER (PARTITION BY c.customer_id, k.campaign_id, changed_on
                             ORDER BY recommendation_date DESC, recommendation_type, recommendation_id) = 1
), facts AS (
  SELECT DISTINCT ON (customer_id, campaign_id, segments_date, segments_device, segments_ad_network_type) s.*
  FROM campaign_stats s JOIN (
    SELECT DISTINCT customer_id, segments_date, load_date, source_suffix FROM campaign_stats
    QUALIFY row_number() OVER (PARTITION BY customer_id, segments_date ORDER BY load_date DESC, source_suffix) = 1
  ) USING (customer_id, segments_date, load_date, source_suffix)
), payloads AS (
  SELECT recommendation_resource_name AS recommendation_id, load_date AS recommendation_date, recommendation_type,
         CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END AS plain,
         CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END AS forecast,
         CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END AS move,
         CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END AS impact
  FROM recommendations
  QUALIFY row_number() OVER (PARTITION BY recommendation_resource_name, load_date, recommendation_type ORDER BY source_suffix) = 1
)
SELECT s.customer_id, s.campaign_id, changed_on, before / 1e6 AS old_amount, amount / 1e6 AS new_amount, s.recommendation_id,
       s.recommendation_type,
       coalesce(TRY_CAST(plain ->> '$.recommendedBudgetAmountMicros' AS DOUBLE),
                TRY_CAST(forecast ->> '$.recommendedBudgetAmountMicros' AS DOUBLE),
                TRY_CAST(move ->> '$.budgetRecommendation.recommendedBudgetAmountMicros' AS DOUBLE),
                TRY_CAST(impact ->> '$.potentialMetrics.costMicros' AS DOUBLE) / 7) / 1e6 AS recommended_amount,
       weekly_cost_increase AS forecast_cost,
       7 * (coalesce(sum(metrics_cost_micros) FILTER (segments_date BETWEEN changed_on AND least(changed_on + 6, DATE '2026-06-30')), 0)
              / least(7, DATE '2026-07-01' - changed_on)
            - coalesce(sum(metrics_cost_micros) FILTER (segments_date BETWEEN eve - 7 AND eve - 1), 0) / 7) / 1e6 AS actual_cost,
       new_weekly_conversions AS forecast_conversions,
       7 * (coalesce(sum(metrics_conversions) FILTER (segments_date BETWEEN changed_on AND least(changed_on + 6, DATE '2026-06-30')), 0)
              / least(7, DATE '2026-07-01' - changed_on)
            - coalesce(sum(metrics_conversions) FILTER (segments_date BETWEEN eve - 7 AND eve - 1), 0) / 7) AS actual_conversions
FROM suggested s JOIN payloads USING (recommendation_id, recommendation_date, recommendation_type)
LEFT JOIN facts f ON f.customer_id = s.customer_id AND f.campaign_id = s.campaign_id
GROUP BY s.customer_id, s.campaign_id, changed_on, eve, before, amount, s.recommendation_id, s.recommendation_type, plain, forecast, move,
         impact, weekly_cost_increase, new_weekly_conversions
