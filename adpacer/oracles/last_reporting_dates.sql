-- Latest counted statistics day before the run day, per account.
WITH newest AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_stats GROUP BY ALL
), counted AS (
  SELECT s.* FROM campaign_stats s JOIN newest USING (source_suffix, segments_date, load_date)
)
SELECT customer_id, max(segments_date) AS last_date
FROM counted WHERE segments_date < DATE '2026-07-01'
GROUP BY customer_id
