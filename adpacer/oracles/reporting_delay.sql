-- Every age looked up on its own: the newest delivery of each shard and day by then.
WITH ages AS (SELECT unnest(range(1, 31)) AS age),
days AS (SELECT DISTINCT source_suffix, segments_date FROM campaign_stats),
newest AS (
  SELECT source_suffix, segments_date, age, max(load_date) AS load_date
  FROM days JOIN campaign_stats USING (source_suffix, segments_date) CROSS JOIN ages
  WHERE load_date <= segments_date + CAST(age AS INTEGER) GROUP BY ALL
), sums AS (
  SELECT customer_id, source_suffix, segments_date, load_date, sum(metrics_cost_micros) AS cost,
         sum(metrics_conversions) AS conversions, sum(metrics_conversions_value) AS value
  FROM campaign_stats GROUP BY ALL
), known AS (SELECT customer_id, segments_date, age, cost, conversions, value FROM newest JOIN sums USING (source_suffix, segments_date, load_date)),
steps AS (
  SELECT c.customer_id, a.age AS step,
         coalesce(coalesce(sum(k.cost) FILTER (k.age = a.age), 0) / nullif(sum(k.cost) FILTER (k.age = a.age + 1), 0), 1) AS cost,
         coalesce(coalesce(sum(k.conversions) FILTER (k.age = a.age), 0) / nullif(sum(k.conversions) FILTER (k.age = a.age + 1), 0), 1) AS conversions,
         coalesce(coalesce(sum(k.value) FILTER (k.age = a.age), 0) / nullif(sum(k.value) FILTER (k.age = a.age + 1), 0), 1) AS value
  FROM (SELECT DISTINCT customer_id FROM campaign_stats) c CROSS JOIN ages a
  LEFT JOIN known k ON k.customer_id IS NOT DISTINCT FROM c.customer_id AND k.age IN (a.age, a.age + 1)
    AND k.segments_date + CAST(a.age AS INTEGER) + 1 <= DATE '2026-07-01'
  WHERE a.age < 30 GROUP BY ALL
)
SELECT n.customer_id, CAST(n.step AS INTEGER) AS days_after, product(s.cost) AS cost_share,
       product(s.conversions) AS conversions_share, product(s.value) AS value_share
FROM steps n JOIN steps s ON s.customer_id IS NOT DISTINCT FROM n.customer_id AND s.step >= n.step
GROUP BY ALL
