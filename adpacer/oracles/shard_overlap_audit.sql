-- Accounts held by two or more shards, with counted fact rows.
WITH newest_campaign_stats AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_stats GROUP BY ALL
), counted_campaign_stats AS (
  SELECT x.* FROM campaign_stats x JOIN newest_campaign_stats USING (source_suffix, segments_date, load_date)
), s AS (
  SELECT customer_id, count(DISTINCT source_suffix) AS shard_count, list_sort(list(DISTINCT source_suffix)) AS shards
  FROM accounts GROUP BY customer_id HAVING count(DISTINCT source_suffix) >= 2
), f AS (SELECT customer_id, count(*) AS fact_rows FROM counted_campaign_stats GROUP BY customer_id)
SELECT s.customer_id, s.shard_count, s.shards, coalesce(f.fact_rows, 0) AS fact_rows
FROM s LEFT JOIN f USING (customer_id)
