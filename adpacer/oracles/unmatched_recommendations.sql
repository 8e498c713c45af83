-- Current eligible recommendations without a matching campaign.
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
), nulls AS (
  SELECT * FROM elig WHERE campaign_segment IS NULL
  QUALIFY row_number() OVER (PARTITION BY recommendation_id ORDER BY load_date DESC, recommendation_type, source_suffix) = 1
), cand AS (
  SELECT recommendation_id, recommendation_type, campaign_segment, load_date AS recommendation_date FROM cur
  UNION ALL
  SELECT recommendation_id, recommendation_type, campaign_segment, load_date FROM nulls
), one AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY recommendation_id
                             ORDER BY recommendation_date DESC, recommendation_type, campaign_segment NULLS FIRST) = 1
)
SELECT recommendation_id, recommendation_type, campaign_segment, recommendation_date,
       CASE WHEN campaign_segment IS NULL THEN 'no_campaign' ELSE 'unknown_campaign' END AS reason
FROM one WHERE recommendation_id NOT IN (SELECT recommendation_id FROM report)
