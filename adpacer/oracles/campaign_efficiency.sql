-- Efficiency ratios of each rolling-metrics row.
WITH newest_campaign_stats AS (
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
), newest_campaign_metrics AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_metrics GROUP BY ALL
), counted_campaign_metrics AS (
  SELECT x.* FROM campaign_metrics x JOIN newest_campaign_metrics USING (source_suffix, segments_date, load_date)
), auction AS (
  SELECT campaign_id,
    CAST(sum(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_video_trueview_views ELSE 0 END) AS BIGINT) AS video_views_30d,
    CAST(sum(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN metrics_video_trueview_views ELSE 0 END) AS BIGINT) AS video_views_custom,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_search_budget_lost_impression_share END) AS budget_lost_30d
  FROM counted_campaign_metrics WHERE segments_date >= DATE '2026-07-01' - 100
  GROUP BY campaign_id
)
SELECT m.customer_id, m.campaign_id,
       (CASE WHEN CAST(m.cost_30d AS DOUBLE) <> 0 THEN m.value_30d / CAST(m.cost_30d AS DOUBLE) END) AS roas_30d,
       (CASE WHEN CAST(m.conversions_30d AS DOUBLE) <> 0 THEN m.cost_30d / CAST(m.conversions_30d AS DOUBLE) END) AS cpa_30d,
       (CASE WHEN CAST(m.impressions_30d AS DOUBLE) <> 0 THEN m.cost_30d / CAST(m.impressions_30d AS DOUBLE) END) * 1000 AS cpm_30d,
       (CASE WHEN CAST(a.video_views_30d AS DOUBLE) <> 0 THEN m.cost_30d / CAST(a.video_views_30d AS DOUBLE) END) AS cpv_30d,
       (CASE WHEN CAST(m.custom_cost AS DOUBLE) <> 0 THEN m.custom_value / CAST(m.custom_cost AS DOUBLE) END) AS roas_custom,
       (CASE WHEN CAST(m.custom_conversions AS DOUBLE) <> 0 THEN m.custom_cost / CAST(m.custom_conversions AS DOUBLE) END) AS cpa_custom,
       (CASE WHEN CAST(m.custom_impressions AS DOUBLE) <> 0 THEN m.custom_cost / CAST(m.custom_impressions AS DOUBLE) END) * 1000 AS cpm_custom,
       (CASE WHEN CAST(a.video_views_custom AS DOUBLE) <> 0 THEN m.custom_cost / CAST(a.video_views_custom AS DOUBLE) END) AS cpv_custom
FROM rolling m LEFT JOIN auction a USING (campaign_id)
