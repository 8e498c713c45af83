-- Rows of each shard and day's latest delivery.
WITH newest_campaign_metrics AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_metrics GROUP BY ALL
), counted_campaign_metrics AS (
  SELECT x.* FROM campaign_metrics x JOIN newest_campaign_metrics USING (source_suffix, segments_date, load_date)
)
SELECT * FROM counted_campaign_metrics
