-- Current, actual and proposed target of each bid-target report row.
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
), srows AS (
  SELECT bidding_strategy_id AS strategy_id, bidding_strategy_name AS name, bidding_strategy_type AS type,
         coalesce(nullif(bidding_strategy_target_cpa_target_cpa_micros, 0),
                  nullif(bidding_strategy_maximize_conversions_target_cpa_micros, 0)) / 1e6 AS target_cpa,
         coalesce(nullif(bidding_strategy_target_roas_target_roas, 0),
                  nullif(bidding_strategy_maximize_conversion_value_target_roas, 0)) AS target_roas,
         'LOCAL' AS ownership, segments_date, load_date, source_suffix
  FROM strategies
  UNION ALL
  SELECT accessible_bidding_strategy_id, accessible_bidding_strategy_name, accessible_bidding_strategy_type,
         coalesce(nullif(accessible_bidding_strategy_target_cpa_target_cpa_micros, 0),
                  nullif(accessible_bidding_strategy_max_conversions_target_cpa_micros, 0)) / 1e6,
         coalesce(nullif(accessible_bidding_strategy_target_roas_target_roas, 0),
                  nullif(accessible_bidding_strategy_max_conversion_value_target_roas, 0)),
         'MANAGER', segments_date, load_date, source_suffix
  FROM accessible_strategies
), portfolio AS (
  SELECT strategy_id, name, type, target_cpa, target_roas, ownership FROM srows
  QUALIFY row_number() OVER (PARTITION BY strategy_id
      ORDER BY (ownership = 'LOCAL') DESC, segments_date DESC, load_date DESC, source_suffix,
               target_cpa DESC NULLS LAST, target_roas DESC NULLS LAST, name NULLS LAST, type NULLS LAST) = 1
), newest_campaign_metrics AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_metrics GROUP BY ALL
), counted_campaign_metrics AS (
  SELECT x.* FROM campaign_metrics x JOIN newest_campaign_metrics USING (source_suffix, segments_date, load_date)
), trow AS (
  SELECT campaign_id, segments_date,
         coalesce(nullif(campaign_target_cpa_target_cpa_micros, 0),
                  nullif(campaign_maximize_conversions_target_cpa_micros, 0)) / 1e6 AS target_cpa,
         coalesce(nullif(campaign_target_roas_target_roas, 0),
                  nullif(campaign_maximize_conversion_value_target_roas, 0)) AS target_roas
  FROM counted_campaign_metrics
), targets AS (
  SELECT * FROM trow WHERE target_cpa IS NOT NULL OR target_roas IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_id
                             ORDER BY segments_date DESC, target_cpa DESC NULLS LAST, target_roas DESC NULLS LAST) = 1
), avg_targets AS (
  SELECT campaign_id,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN nullif(metrics_average_target_cpa_micros, 0) / 1e6 END) AS avg_cpa_30d,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN nullif(metrics_average_target_roas, 0) END) AS avg_roas_30d,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN nullif(metrics_average_target_cpa_micros, 0) / 1e6 END) AS avg_cpa_custom,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN nullif(metrics_average_target_roas, 0) END) AS avg_roas_custom,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_search_budget_lost_impression_share END) AS budget_lost_30d
  FROM counted_campaign_metrics WHERE segments_date >= DATE '2026-07-01' - 100
  GROUP BY campaign_id
), bidding AS (
  SELECT c.customer_id, c.campaign_id, c.campaign_bidding_strategy IS NOT NULL AS is_portfolio, c.strategy_id,
         p.ownership, coalesce(p.ownership = 'LOCAL', false) AS is_local,
         coalesce(p.ownership = 'MANAGER', false) AS is_manager_owned,
         p.target_cpa AS portfolio_target_cpa, p.target_roas AS portfolio_target_roas,
         t.target_cpa AS campaign_target_cpa, t.target_roas AS campaign_target_roas,
         coalesce(p.target_cpa, t.target_cpa) AS effective_target_cpa,
         coalesce(p.target_roas, t.target_roas) AS effective_target_roas
  FROM camps c LEFT JOIN portfolio p ON p.strategy_id = c.strategy_id
  LEFT JOIN targets t ON t.campaign_id = c.campaign_id
), rt AS (
  SELECT r.recommendation_id, p.cpa_multiplier, p.roas_multiplier,
         b.effective_target_cpa * p.cpa_multiplier AS new_target_cpa,
         b.effective_target_roas * p.roas_multiplier AS new_target_roas
  FROM report r
  LEFT JOIN bidding b ON b.customer_id = r.account_id AND b.campaign_id = r.campaign_id
  LEFT JOIN payloads p USING (recommendation_id)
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
)
SELECT r.recommendation_id, r.account_id, r.campaign_id, r.recommendation_type,
       CASE WHEN r.recommendation_type = 'RAISE_TARGET_CPA' THEN b.effective_target_cpa ELSE b.effective_target_roas END AS current_target,
       CASE WHEN r.recommendation_type = 'RAISE_TARGET_CPA' THEN (CASE WHEN CAST(m.conversions_30d AS DOUBLE) <> 0 THEN m.cost_30d / CAST(m.conversions_30d AS DOUBLE) END)
            ELSE (CASE WHEN CAST(m.cost_30d AS DOUBLE) <> 0 THEN m.value_30d / CAST(m.cost_30d AS DOUBLE) END) END AS actual,
       CASE WHEN r.recommendation_type = 'RAISE_TARGET_CPA' THEN rt.new_target_cpa ELSE rt.new_target_roas END AS proposed,
       CASE WHEN r.recommendation_type = 'RAISE_TARGET_CPA' THEN rt.cpa_multiplier ELSE rt.roas_multiplier END AS multiplier
FROM report r
LEFT JOIN bidding b ON b.customer_id = r.account_id AND b.campaign_id = r.campaign_id
LEFT JOIN rolling m ON m.customer_id = r.account_id AND m.campaign_id = r.campaign_id
LEFT JOIN rt USING (recommendation_id)
WHERE r.recommendation_type IN ('RAISE_TARGET_CPA', 'LOWER_TARGET_ROAS')
