-- The 104-column daily recommendation report.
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
  SELECT customer_id, campaign_id, campaign_name, campaign_advertising_channel_type AS channel_type,
         campaign_advertising_channel_sub_type AS channel_sub_type,
         campaign_bidding_strategy_type AS bidding_strategy_type, campaign_bidding_strategy,
         CASE WHEN regexp_full_match(split_part(campaign_campaign_budget, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_campaign_budget, '/', 4) AS BIGINT) END AS budget_id,
         CASE WHEN regexp_full_match(split_part(campaign_bidding_strategy, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_bidding_strategy, '/', 4) AS BIGINT) END AS strategy_id
  FROM campaigns
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY load_date DESC, source_suffix) = 1
), settings AS (
  SELECT campaign_id, campaign_ai_max_setting_enable_ai_max AS flag,
         CASE WHEN json_valid(campaign_asset_automation_settings)
                   AND json_type(campaign_asset_automation_settings) = 'ARRAY'
              THEN CAST(json_extract(campaign_asset_automation_settings, '$[*]') AS VARCHAR[])
              ELSE []::VARCHAR[] END AS items
  FROM campaign_settings
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY load_date DESC, source_suffix) = 1
), flags AS (
  SELECT campaign_id,
         coalesce(CASE lower(flag) WHEN 'true' THEN true WHEN 'false' THEN false END, false) AS is_ai_max,
         coalesce(contains(list_filter(items, lambda x: contains(x, 'FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION'))[1], 'OPTED_IN'), true) AS url,
         coalesce(contains(list_filter(items, lambda x: contains(x, 'TEXT_ASSET_AUTOMATION'))[1], 'OPTED_IN'), false) AS txt
  FROM settings
),
accts AS (
  SELECT customer_id, customer_descriptive_name AS account_name, customer_currency_code AS currency_code,
         source_suffix AS manager_id
  FROM accounts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC, source_suffix) = 1
), matched AS (
  SELECT cur.recommendation_id, cur.recommendation_type, cur.load_date AS recommendation_date,
         c.customer_id AS account_id, c.campaign_id, c.campaign_name, c.channel_type, c.channel_sub_type,
         c.bidding_strategy_type, c.budget_id, c.strategy_id, c.campaign_bidding_strategy AS portfolio_resource_name,
         coalesce(f.is_ai_max, false) AS is_ai_max, coalesce(f.url, false) AS url, coalesce(f.txt, false) AS txt
  FROM cur JOIN camps c ON cur.campaign_segment = CAST(c.campaign_id AS VARCHAR)
  LEFT JOIN flags f ON f.campaign_id = c.campaign_id
  QUALIFY row_number() OVER (PARTITION BY cur.recommendation_id ORDER BY c.customer_id, c.campaign_id) = 1
), imp AS (
  SELECT recommendation_id, CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END AS imp FROM cur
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
), rec_budgets AS (
  SELECT recommendation_id,
    coalesce((CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.currentBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.currentBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.baseMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.baseMetrics.costMicros')) AS DOUBLE) END) / 7) / 1e6 AS current_budget,
    coalesce((CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_campaign_budget_recommendation) THEN recommendation_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_forecasting_campaign_budget_recommendation) THEN recommendation_forecasting_campaign_budget_recommendation END), '$.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.recommendedBudgetAmountMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.budgetRecommendation.recommendedBudgetAmountMicros')) AS DOUBLE) END), (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.potentialMetrics.costMicros'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END), '$.potentialMetrics.costMicros')) AS DOUBLE) END) / 7) / 1e6 AS new_budget
  FROM cur
), payloads AS (
  SELECT recommendation_id,
    (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_raise_target_cpa_recommendation) THEN recommendation_raise_target_cpa_recommendation END), '$.recommendedTargetMultiplier'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_raise_target_cpa_recommendation) THEN recommendation_raise_target_cpa_recommendation END), '$.recommendedTargetMultiplier')) AS DOUBLE) END) AS cpa_multiplier,
    (CASE WHEN regexp_full_match(json_extract_string((CASE WHEN json_valid(recommendation_lower_target_roas_recommendation) THEN recommendation_lower_target_roas_recommendation END), '$.recommendedTargetMultiplier'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string((CASE WHEN json_valid(recommendation_lower_target_roas_recommendation) THEN recommendation_lower_target_roas_recommendation END), '$.recommendedTargetMultiplier')) AS DOUBLE) END) AS roas_multiplier,
    CASE WHEN len(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')) >= 4
              AND regexp_full_match(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')[4], '[0-9]+')
         THEN TRY_CAST(string_split(json_extract_string((CASE WHEN json_valid(recommendation_move_unused_budget_recommendation) THEN recommendation_move_unused_budget_recommendation END), '$.excessCampaignBudget'), '/')[4] AS BIGINT) END AS donor_budget_id
  FROM cur
), tok AS (
  SELECT recommendation_id, split_part(recommendation_id, '/', 2) AS account_id,
         translate(regexp_replace(regexp_extract(recommendation_id, '[^/]*$'), '[^A-Za-z0-9_-]', '', 'g'), '-_', '+/') AS std
  FROM cur
), dec AS (
  SELECT recommendation_id, account_id,
         regexp_replace(CAST(TRY(from_base64(std || repeat('=', CAST((4 - length(std) % 4) % 4 AS INTEGER)))) AS VARCHAR),
                        '\\x[0-9A-Fa-f]{2}', '#', 'g') AS txt
  FROM tok
), link_ids AS (
  SELECT recommendation_id, account_id,
         coalesce(list_filter(regexp_extract_all(txt, '[0-9]{5,15}'),
                              lambda m: m IS DISTINCT FROM replace(account_id, '-', ''))[1], account_id) AS link_id
  FROM dec
), fxr AS (
  SELECT base_currency, rate FROM fx_rates WHERE target_currency = 'EUR'
  QUALIFY row_number() OVER (PARTITION BY base_currency ORDER BY date DESC) = 1
), lb AS (
  SELECT customer_id, campaign_budget_id AS budget_id, campaign_budget_name AS budget_name,
         campaign_budget_amount_micros / 1e6 AS daily_amount, campaign_budget_total_amount_micros / 1e6 AS total_amount,
         campaign_budget_delivery_method AS delivery_method, campaign_budget_explicitly_shared AS is_shared
  FROM budgets
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_budget_id ORDER BY load_date DESC, source_suffix) = 1
), lp AS (
  SELECT campaign_budget_id AS budget_id, campaign_budget_period AS period FROM budget_settings
  QUALIFY row_number() OVER (PARTITION BY campaign_budget_id ORDER BY load_date DESC, source_suffix) = 1
), cbb AS (
  SELECT customer_id, budget_id, string_agg(campaign_name, ', ' ORDER BY campaign_name) AS names
  FROM camps GROUP BY customer_id, budget_id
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
  SELECT c.customer_id, c.campaign_id, c.campaign_bidding_strategy IS NOT NULL AS is_portfolio,
         p.ownership, p.name AS portfolio_name,
         coalesce(p.target_cpa, t.target_cpa) AS effective_target_cpa,
         coalesce(p.target_roas, t.target_roas) AS effective_target_roas
  FROM camps c LEFT JOIN portfolio p ON p.strategy_id = c.strategy_id
  LEFT JOIN targets t ON t.campaign_id = c.campaign_id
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
    sum(CASE WHEN c.segments_date >= DATE '2026-07-01' - 7 THEN c.metrics_cost_micros / 1e6 ELSE 0 END) AS cost_7d,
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
), nm2 AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_metrics GROUP BY ALL
), cm2 AS (
  SELECT x.* FROM campaign_metrics x JOIN nm2 USING (source_suffix, segments_date, load_date)
), auction AS (
  SELECT campaign_id,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_search_rank_lost_impression_share END) AS rank_lost_30d,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_search_budget_lost_impression_share END) AS budget_lost_30d,
    CAST(sum(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_video_trueview_views ELSE 0 END) AS BIGINT) AS video_views_30d,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN metrics_search_rank_lost_impression_share END) AS rank_lost_custom,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN metrics_search_budget_lost_impression_share END) AS budget_lost_custom,
    CAST(sum(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN metrics_video_trueview_views ELSE 0 END) AS BIGINT) AS video_views_custom
  FROM cm2 WHERE segments_date >= DATE '2026-07-01' - 100
  GROUP BY campaign_id
), base AS (
  SELECT m.*, a.account_name, a.manager_id, a.currency_code, f.rate, i.*, b.current_budget, b.new_budget,
         pl.cpa_multiplier, pl.roas_multiplier, pl.donor_budget_id, l.link_id,
         row_number() OVER (PARTITION BY m.campaign_id
                            ORDER BY (b.new_budget IS NOT NULL) DESC, m.recommendation_date DESC,
                                     m.recommendation_type, m.recommendation_id) AS rank
  FROM matched m
  LEFT JOIN accts a ON a.customer_id = m.account_id
  LEFT JOIN fxr f ON f.base_currency = a.currency_code
  LEFT JOIN impact i ON i.recommendation_id = m.recommendation_id
  LEFT JOIN rec_budgets b ON b.recommendation_id = m.recommendation_id
  LEFT JOIN payloads pl ON pl.recommendation_id = m.recommendation_id
  LEFT JOIN link_ids l ON l.recommendation_id = m.recommendation_id
)
SELECT
  CAST(x.rank AS BIGINT) AS recommendationNumber, x.manager_id AS mccId, x.account_id AS accountId,
  x.account_name AS accountName, TIMESTAMP '2026-07-01 05:00:00' AS timestamp,
  x.recommendation_id AS recommendationId, x.recommendation_type AS recommendationType,
  'https://ads.example.test/recommendations?ocid=' || x.link_id || '&opp=100' AS recommendationsDetailsUrl,
  'https://ads.example.test/overview?campaignId=' || CAST(x.campaign_id AS VARCHAR) || '&ocid=' || x.link_id AS campaignUrl,
  x.campaign_id AS campaignId, x.campaign_name AS campaignName, x.channel_type AS campaignType,
  x.channel_sub_type AS campaignSubType, x.is_ai_max AS campaignIsAiMax,
  x.txt AS campaignAiMaxTextCustomizationEnabled, x.url AS campaignAiMaxFinalUrlExpansionEnabled,
  x.currency_code AS currencyCode, CASE WHEN x.rate IS NOT NULL THEN 'EUR' END AS currencyCodeGlobal,
  b.budget_name AS campaignBudgetName, b.daily_amount AS campaignBudgetAmount, b.total_amount AS campaignBudgetTotalAmount,
  b.delivery_method AS campaignBudgetDeliveryMethod, bp.period AS campaignBudgetType, b.is_shared AS campaignBudgetIsShared,
  bd.is_portfolio AS campaignIsPortfolioBiddingStrategy, bd.portfolio_name AS campaignPortfolioBiddingStrategyName,
  x.portfolio_resource_name AS portfolioStrategyResourceName, bd.ownership AS portfolioOwnerId,
  coalesce(bd.ownership = 'LOCAL', false) AS isLocallyOwnedPortfolio,
  coalesce(bd.ownership = 'MANAGER', false) AS campaignPortfolioIsManagerOwned,
  x.bidding_strategy_type AS campaignBiddingStrategyType,
  bd.effective_target_roas AS campaignBiddingTargetRoas, bd.effective_target_cpa AS campaignBiddingTargetCpa,
  r.yesterday_cost AS campaignStatsYesterdayCost, r.cost_7d AS campaignStats7DaysCost, r.cost_30d AS campaign30DaysCost,
  r.value_30d AS campaign30DaysConversionsValue, r.conversions_30d AS campaign30DaysConversions,
  (CASE WHEN CAST(r.cost_30d AS DOUBLE) <> 0 THEN r.value_30d / CAST(r.cost_30d AS DOUBLE) END) AS campaign30DaysRoas,
  (CASE WHEN CAST(r.conversions_30d AS DOUBLE) <> 0 THEN r.cost_30d / CAST(r.conversions_30d AS DOUBLE) END) AS campaign30DaysCpa,
  (CASE WHEN CAST(r.impressions_30d AS DOUBLE) <> 0 THEN r.cost_30d / CAST(r.impressions_30d AS DOUBLE) END) * 1000 AS campaign30DaysAvgCpm,
  (CASE WHEN CAST(au.video_views_30d AS DOUBLE) <> 0 THEN r.cost_30d / CAST(au.video_views_30d AS DOUBLE) END) AS campaign30DaysAvgCpv,
  CAST(NULL AS BIGINT) AS campaign30DaysUniqueUsers,
  coalesce(av.avg_roas_30d, bd.effective_target_roas) AS campaign30DaysAvgTargetRoas,
  coalesce(av.avg_cpa_30d, bd.effective_target_cpa) AS campaign30DaysAvgTargetCpa,
  au.rank_lost_30d AS campaign30DaysSearchRankLostImpressionShare,
  au.budget_lost_30d AS campaign30DaysSearchBudgetLostImpressionShare,
  CAST(NULL AS BIGINT) AS campaign30DaysTargetChangesCount,
  r.custom_cost AS campaignCustomRangeCost, r.custom_value AS campaignCustomRangeConversionsValue,
  r.custom_conversions AS campaignCustomRangeConversions,
  (CASE WHEN CAST(r.custom_cost AS DOUBLE) <> 0 THEN r.custom_value / CAST(r.custom_cost AS DOUBLE) END) AS campaignCustomRangeRoas,
  (CASE WHEN CAST(r.custom_conversions AS DOUBLE) <> 0 THEN r.custom_cost / CAST(r.custom_conversions AS DOUBLE) END) AS campaignCustomRangeCpa,
  (CASE WHEN CAST(r.custom_impressions AS DOUBLE) <> 0 THEN r.custom_cost / CAST(r.custom_impressions AS DOUBLE) END) * 1000 AS campaignCustomRangeAvgCpm,
  (CASE WHEN CAST(au.video_views_custom AS DOUBLE) <> 0 THEN r.custom_cost / CAST(au.video_views_custom AS DOUBLE) END) AS campaignCustomRangeAvgCpv,
  CAST(NULL AS BIGINT) AS campaignCustomRangeUniqueUsers,
  coalesce(av.avg_roas_custom, bd.effective_target_roas) AS campaignCustomRangeAvgTargetRoas,
  coalesce(av.avg_cpa_custom, bd.effective_target_cpa) AS campaignCustomRangeAvgTargetCpa,
  DATE '2026-07-01' - 37 AS campaignCustomRangeStartDate, DATE '2026-07-01' - 7 AS campaignCustomRangeEndDate,
  au.rank_lost_custom AS campaignCustomRangeSearchRankLostImpressionShare,
  au.budget_lost_custom AS campaignCustomRangeSearchBudgetLostImpressionShare,
  x.current_budget AS recommendationCurrentBudgetAmount,
  (CASE WHEN CAST(x.rate AS DOUBLE) <> 0 THEN x.current_budget / CAST(x.rate AS DOUBLE) END) AS recommendationCurrentBudgetAmountGlobal,
  x.new_budget AS recommendationNewBudgetAmount,
  (CASE WHEN CAST(x.rate AS DOUBLE) <> 0 THEN x.new_budget / CAST(x.rate AS DOUBLE) END) AS recommendationNewBudgetAmountGlobal,
  bd.effective_target_cpa * x.cpa_multiplier AS recommendationNewTargetCpa,
  bd.effective_target_roas * x.roas_multiplier AS recommendationNewTargetRoas,
  x.base_cost AS recommendationBaseCost, x.potential_cost AS recommendationPotentialCost,
  x.base_clicks AS recommendationBaseClicks, x.potential_clicks AS recommendationPotentialClicks,
  x.base_conversions AS recommendationBaseConversions, x.potential_conversions AS recommendationPotentialConversions,
  x.base_value AS recommendationBaseConversionsValue,
  (CASE WHEN CAST(x.rate AS DOUBLE) <> 0 THEN x.base_value / CAST(x.rate AS DOUBLE) END) AS recommendationBaseConversionsValueGlobal,
  x.potential_value AS recommendationPotentialConversionsValue,
  (CASE WHEN CAST(x.rate AS DOUBLE) <> 0 THEN x.potential_value / CAST(x.rate AS DOUBLE) END) AS recommendationPotentialConversionsValueGlobal,
  (CASE WHEN CAST(x.base_conversions AS DOUBLE) <> 0 THEN x.base_cost / CAST(x.base_conversions AS DOUBLE) END) AS recommendationBaseCpa,
  (CASE WHEN CAST(x.potential_conversions AS DOUBLE) <> 0 THEN x.potential_cost / CAST(x.potential_conversions AS DOUBLE) END) AS recommendationPotentialCpa,
  (CASE WHEN CAST(x.base_cost AS DOUBLE) <> 0 THEN x.base_value / CAST(x.base_cost AS DOUBLE) END) AS recommendationBaseRoas,
  (CASE WHEN CAST(x.potential_cost AS DOUBLE) <> 0 THEN x.potential_value / CAST(x.potential_cost AS DOUBLE) END) AS recommendationPotentialRoas,
  x.base_impressions AS recommendationBaseImpressions, x.potential_impressions AS recommendationPotentialImpressions,
  x.base_video_views AS recommendationBaseVideoViews, x.potential_video_views AS recommendationPotentialVideoViews,
  (CASE WHEN CAST(r.conversions_30d AS DOUBLE) <> 0 THEN r.value_30d / CAST(r.conversions_30d AS DOUBLE) END) * (x.potential_conversions * (30.0 / 7)) AS campaignCalculated30DaysPotentialConversionValue,
  (CASE WHEN CAST(r.custom_conversions AS DOUBLE) <> 0 THEN r.custom_value / CAST(r.custom_conversions AS DOUBLE) END) * (x.potential_conversions * ((37 - 7) / 7.0)) AS campaignCalculatedCustomRangePotentialConversionValue,
  (CASE WHEN CAST(b.daily_amount AS DOUBLE) <> 0 THEN r.yesterday_cost / CAST(b.daily_amount AS DOUBLE) END) AS campaignPercentageOfBudgetUsedYesterday,
  x.potential_cost - x.base_cost AS weeklyCostIncrease,
  (CASE WHEN CAST(x.rate AS DOUBLE) <> 0 THEN (x.potential_cost - x.base_cost) / CAST(x.rate AS DOUBLE) END) AS weeklyCostIncreaseGlobal,
  x.potential_conversions - x.base_conversions AS newWeeklyConversions,
  b.daily_amount * 30 AS dailyBudget30Days, b.daily_amount * 30 - r.cost_30d AS dailyBudgetDelta,
  (CASE WHEN CAST(r.cost_30d AS DOUBLE) <> 0 THEN r.value_30d / CAST(r.cost_30d AS DOUBLE) END) - coalesce(av.avg_roas_30d, bd.effective_target_roas) AS targetRoasDelta,
  (CASE WHEN CAST(r.conversions_30d AS DOUBLE) <> 0 THEN r.cost_30d / CAST(r.conversions_30d AS DOUBLE) END) - coalesce(av.avg_cpa_30d, bd.effective_target_cpa) AS targetCpaDelta,
  (CASE WHEN CAST(x.base_conversions AS DOUBLE) <> 0 THEN x.base_cost / CAST(x.base_conversions AS DOUBLE) END) - (CASE WHEN CAST(x.potential_conversions AS DOUBLE) <> 0 THEN x.potential_cost / CAST(x.potential_conversions AS DOUBLE) END) AS recommendationCpaDelta,
  (CASE WHEN CAST(x.base_cost AS DOUBLE) <> 0 THEN x.base_value / CAST(x.base_cost AS DOUBLE) END) - (CASE WHEN CAST(x.potential_cost AS DOUBLE) <> 0 THEN x.potential_value / CAST(x.potential_cost AS DOUBLE) END) AS recommendationRoasDelta,
  dc.names AS moveBudgetSourceCampaigns, db.budget_name AS moveBudgetSourceBudgetName, dp.period AS moveBudgetSourceBudgetType,
  db.delivery_method AS moveBudgetSourceBudgetDeliveryMethod, db.is_shared AS moveBudgetSourceBudgetIsShared,
  db.daily_amount AS moveBudgetSourceBudgetAmount
FROM base x
LEFT JOIN lb b ON b.customer_id = x.account_id AND b.budget_id = x.budget_id
LEFT JOIN lp bp ON bp.budget_id = b.budget_id
LEFT JOIN bidding bd ON bd.customer_id = x.account_id AND bd.campaign_id = x.campaign_id
LEFT JOIN rolling r ON r.customer_id = x.account_id AND r.campaign_id = x.campaign_id
LEFT JOIN auction au ON au.campaign_id = x.campaign_id
LEFT JOIN avg_targets av ON av.campaign_id = x.campaign_id
LEFT JOIN lb db ON db.customer_id = x.account_id AND db.budget_id = x.donor_budget_id
LEFT JOIN lp dp ON dp.budget_id = x.donor_budget_id
LEFT JOIN cbb dc ON dc.customer_id = x.account_id AND dc.budget_id = x.donor_budget_id
