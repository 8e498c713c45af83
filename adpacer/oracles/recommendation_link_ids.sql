-- Link id decoded from each current recommendation's name token.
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
)
SELECT recommendation_id, account_id, link_id FROM link_ids
