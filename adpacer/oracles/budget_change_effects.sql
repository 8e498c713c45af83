-- Each budget change with its weeks compared directly: facts are summed over date ranges, not looked up by day.
WITH amounts AS (
  SELECT customer_id, campaign_budget_id AS budget_id, load_date, campaign_budget_amount_micros AS amount FROM budgets
  WHERE amount IS NOT NULL AND budget_id IS NOT NULL AND load_date <= DATE '2026-06-30'
  QUALIFY row_number() OVER (PARTITION BY customer_id, budget_id, load_date ORDER BY source_suffix, amount) = 1
), changes AS (
  SELECT customer_id, budget_id, load_date AS changed_on, amount, lag(amount) OVER w AS before, lag(load_date) OVER w AS eve
  FROM amounts WINDOW w AS (PARTITION BY customer_id, budget_id ORDER BY load_date)
), facts AS (
  SELECT DISTINCT ON (customer_id, campaign_id, segments_date, segments_device, segments_ad_network_type) s.*
  FROM campaign_stats s JOIN (
    SELECT DISTINCT customer_id, segments_date, load_date, source_suffix FROM campaign_stats
    QUALIFY row_number() OVER (PARTITION BY customer_id, segments_date ORDER BY load_date DESC, source_suffix) = 1
  ) USING (customer_id, segments_date, load_date, source_suffix)
), spent AS (
  SELECT customer_id, budget_id, segments_date, sum(metrics_cost_micros) / 1e6 AS cost, sum(metrics_conversions) AS conversions
  FROM facts JOIN ({latest_campaigns}) USING (customer_id, campaign_id) GROUP BY ALL
)
SELECT c.customer_id, c.budget_id, changed_on, before / 1e6 AS old_amount, amount / 1e6 AS new_amount,
       CAST(least(7, DATE '2026-07-01' - changed_on) AS INTEGER) AS after_days,
       coalesce(sum(cost) FILTER (segments_date BETWEEN eve - 7 AND eve - 1), 0) / 7 AS cost_before,
       coalesce(sum(cost) FILTER (segments_date BETWEEN changed_on AND least(changed_on + 6, DATE '2026-06-30')), 0)
         / least(7, DATE '2026-07-01' - changed_on) AS cost_after,
       coalesce(sum(conversions) FILTER (segments_date BETWEEN eve - 7 AND eve - 1), 0) / 7 AS conversions_before,
       coalesce(sum(conversions) FILTER (segments_date BETWEEN changed_on AND least(changed_on + 6, DATE '2026-06-30')), 0)
         / least(7, DATE '2026-07-01' - changed_on) AS conversions_after
FROM changes c LEFT JOIN spent s ON s.customer_id = c.customer_id AND s.budget_id = c.budget_id
WHERE before <> amount GROUP BY c.customer_id, c.budget_id, changed_on, before, amount, eve
