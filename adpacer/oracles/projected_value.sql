-- Potential conversions valued at the observed value per conversion.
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
),  imp AS (
  SELECT recommendation_id, CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END AS imp FROM cur
), impact AS (
  SELECT recommendation_id, (CASE WHEN regexp_full_match(json_extract_string(imp, '$.potentialMetrics.conversions'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(json_extract_string(imp, '$.potentialMetrics.conversions')) AS DOUBLE) END) AS potential_conversions FROM imp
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
SELECT r.recommendation_id,
       (CASE WHEN CAST(m.conversions_30d AS DOUBLE) <> 0 THEN m.value_30d / CAST(m.conversions_30d AS DOUBLE) END) * (i.potential_conversions * (30.0 / 7)) AS value_30d_projected,
       (CASE WHEN CAST(m.custom_conversions AS DOUBLE) <> 0 THEN m.custom_value / CAST(m.custom_conversions AS DOUBLE) END) * (i.potential_conversions * ((37 - 7) / 7.0)) AS value_custom_projected
FROM report r
LEFT JOIN rolling m ON m.customer_id = r.account_id AND m.campaign_id = r.campaign_id
LEFT JOIN impact i USING (recommendation_id)
