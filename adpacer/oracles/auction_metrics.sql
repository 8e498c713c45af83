-- Per-campaign auction metrics over counted rows in the horizon, with latest targets.
WITH newest AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_metrics GROUP BY ALL
), counted AS (
  SELECT m.* FROM campaign_metrics m JOIN newest USING (source_suffix, segments_date, load_date)
), t AS (
  SELECT campaign_id, segments_date,
         coalesce(nullif(campaign_target_cpa_target_cpa_micros, 0),
                  nullif(campaign_maximize_conversions_target_cpa_micros, 0)) / 1e6 AS target_cpa,
         coalesce(nullif(campaign_target_roas_target_roas, 0),
                  nullif(campaign_maximize_conversion_value_target_roas, 0)) AS target_roas
  FROM counted
), targets AS (
  SELECT * FROM t WHERE target_cpa IS NOT NULL OR target_roas IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_id
                             ORDER BY segments_date DESC, target_cpa DESC NULLS LAST, target_roas DESC NULLS LAST) = 1
), agg AS (
  SELECT campaign_id,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_search_rank_lost_impression_share END) AS rank_lost_30d,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_search_budget_lost_impression_share END) AS budget_lost_30d,
    CAST(sum(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_video_trueview_views ELSE 0 END) AS BIGINT) AS video_views_30d,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN nullif(metrics_average_target_cpa_micros, 0) / 1e6 END) AS avg_target_cpa_30d,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN nullif(metrics_average_target_roas, 0) END) AS avg_target_roas_30d,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN metrics_search_rank_lost_impression_share END) AS rank_lost_custom,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN metrics_search_budget_lost_impression_share END) AS budget_lost_custom,
    CAST(sum(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN metrics_video_trueview_views ELSE 0 END) AS BIGINT) AS video_views_custom,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN nullif(metrics_average_target_cpa_micros, 0) / 1e6 END) AS avg_target_cpa_custom,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN nullif(metrics_average_target_roas, 0) END) AS avg_target_roas_custom
  FROM counted WHERE segments_date >= DATE '2026-07-01' - 100
  GROUP BY campaign_id
)
SELECT agg.*, targets.target_cpa, targets.target_roas
FROM agg LEFT JOIN targets USING (campaign_id)
