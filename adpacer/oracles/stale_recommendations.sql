-- Current recommendations missing from the newest snapshot of a shard that held them.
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
), seen AS (
  SELECT recommendation_resource_name AS recommendation_id, max(load_date) AS last_seen FROM recommendations GROUP BY 1
), shard_newest AS (
  SELECT source_suffix, max(load_date) AS newest FROM recommendations GROUP BY 1
), holders AS (
  SELECT DISTINCT recommendation_resource_name AS recommendation_id, source_suffix FROM recommendations
), shard_last AS (
  SELECT recommendation_id, max(newest) AS shard_last FROM holders JOIN shard_newest USING (source_suffix) GROUP BY 1
), one AS (
  SELECT DISTINCT ON (recommendation_id) recommendation_id, recommendation_type FROM cur ORDER BY recommendation_id
)
SELECT one.recommendation_id, one.recommendation_type, last_seen, shard_last,
       CAST(shard_last - last_seen AS INTEGER) AS days_stale
FROM one JOIN seen USING (recommendation_id) JOIN shard_last USING (recommendation_id)
WHERE last_seen < shard_last
