-- Yesterday's share of the daily budget, 30-day budget and headroom.
WITH camps AS (
  SELECT customer_id, campaign_id, campaign_name, campaign_bidding_strategy,
         CASE WHEN regexp_full_match(split_part(campaign_campaign_budget, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_campaign_budget, '/', 4) AS BIGINT) END AS budget_id,
         CASE WHEN regexp_full_match(split_part(campaign_bidding_strategy, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_bidding_strategy, '/', 4) AS BIGINT) END AS strategy_id
  FROM campaigns
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY load_date DESC, source_suffix) = 1
), lb AS (
  SELECT customer_id, campaign_budget_id AS budget_id, campaign_budget_amount_micros / 1e6 AS daily_budget
  FROM budgets
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_budget_id ORDER BY load_date DESC, source_suffix) = 1
), newest_campaign_stats AS (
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
), pacing AS (
  SELECT c.customer_id, c.campaign_id, c.budget_id, b.daily_budget, m.yesterday_cost,
         (CASE WHEN CAST(b.daily_budget AS DOUBLE) <> 0 THEN m.yesterday_cost / CAST(b.daily_budget AS DOUBLE) END) AS used_fraction,
         b.daily_budget * 30 AS budget_30d, b.daily_budget * 30 - m.cost_30d AS headroom_30d, m.cost_30d
  FROM camps c JOIN lb b ON b.customer_id = c.customer_id AND b.budget_id = c.budget_id
  LEFT JOIN rolling m ON m.customer_id = c.customer_id AND m.campaign_id = c.campaign_id
)
SELECT customer_id, campaign_id, budget_id, daily_budget, yesterday_cost, used_fraction, budget_30d, headroom_30d
FROM pacing
