-- Every run day repeated on its own: what had been loaded by then, matched and reduced to one row per recommendation.
WITH days AS (
  SELECT CAST(unnest(generate_series((SELECT min(load_date) FROM recommendations)::TIMESTAMP, TIMESTAMP '2026-07-01', INTERVAL 1 DAY)) AS DATE) AS run_date
), cur AS (
  SELECT run_date, r.*, string_split(recommendation_campaign, '/')[4] AS segment
  FROM days JOIN recommendations r ON r.load_date BETWEEN run_date - 30 AND run_date
  WHERE recommendation_type IN ('CAMPAIGN_BUDGET', 'FORECASTING_CAMPAIGN_BUDGET', 'MARGINAL_ROI_CAMPAIGN_BUDGET', 'MOVE_UNUSED_BUDGET', 'RAISE_TARGET_CPA', 'LOWER_TARGET_ROAS')
    AND segment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, segment, recommendation_type
                             ORDER BY load_date DESC, recommendation_resource_name, source_suffix) = 1
), matched AS (
  SELECT cur.*, c.campaign_id
  FROM cur JOIN (SELECT campaign_id, min(load_date) AS known FROM campaigns GROUP BY campaign_id) c
    ON CAST(c.campaign_id AS VARCHAR) = segment AND known <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date, recommendation_resource_name
                             ORDER BY load_date DESC, recommendation_type, c.campaign_id) = 1
), seen AS (
  SELECT recommendation_resource_name, min(load_date) AS first_seen FROM recommendations GROUP BY ALL
), impact AS (
  SELECT *, CASE WHEN json_valid(recommendation_impact) THEN recommendation_impact END AS imp FROM matched
)
SELECT run_date, recommendation_resource_name AS recommendation_id, recommendation_type, campaign_id,
       load_date AS recommendation_date, first_seen, CAST(load_date - first_seen AS INTEGER) AS days_open,
       TRY_CAST(json_extract_string(imp, '$.potentialMetrics.costMicros') AS DOUBLE) / 1e6
         - TRY_CAST(json_extract_string(imp, '$.baseMetrics.costMicros') AS DOUBLE) / 1e6 AS weekly_cost_increase,
       TRY_CAST(json_extract_string(imp, '$.potentialMetrics.conversions') AS DOUBLE)
         - TRY_CAST(json_extract_string(imp, '$.baseMetrics.conversions') AS DOUBLE) AS new_weekly_conversions,
       TRY_CAST(json_extract_string(imp, '$.potentialMetrics.conversionsValue') AS DOUBLE)
         - TRY_CAST(json_extract_string(imp, '$.baseMetrics.conversionsValue') AS DOUBLE) AS weekly_value_increase
FROM impact JOIN seen USING (recommendation_resource_name)
