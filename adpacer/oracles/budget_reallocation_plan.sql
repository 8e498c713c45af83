-- Needs in order of return, each granted what the pool holds beyond all earlier needs.
WITH limited AS ({budget_limited_campaigns}), budget AS ({latest_budgets}), spend AS ({rolling_metrics_deduped}),
campaign AS (
  SELECT customer_id AS account_id, campaign_id, TRY_CAST(string_split(campaign_campaign_budget, '/')[4] AS BIGINT) AS budget_id FROM campaigns
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY load_date DESC, source_suffix) = 1
), need AS (
  SELECT account_id, budget_id, campaign_id, (new_budget - current_budget) * 30 AS need_30d, conversion_uplift / need_30d AS yield
  FROM limited JOIN campaign USING (account_id, campaign_id)
  WHERE new_budget > current_budget AND conversion_uplift > 0 AND budget_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, budget_id ORDER BY yield DESC, campaign_id) = 1
), used AS (
  SELECT account_id, c.budget_id, any_value(daily_amount) * 30 - coalesce(sum(cost_30d), 0) AS headroom
  FROM campaign c JOIN budget b ON b.customer_id = account_id AND b.budget_id = c.budget_id
  LEFT JOIN spend s ON s.customer_id = account_id AND s.campaign_id = c.campaign_id
  WHERE daily_amount IS NOT NULL GROUP BY account_id, c.budget_id
), pool AS (
  SELECT account_id, sum(headroom) AS pool FROM used ANTI JOIN need USING (account_id, budget_id) WHERE headroom > 0 GROUP BY account_id
), served AS (
  SELECT *, coalesce(pool, 0) AS pool_30d, row_number() OVER o AS place, sum(need_30d) OVER o AS up_to
  FROM need LEFT JOIN pool USING (account_id) WINDOW o AS (PARTITION BY account_id ORDER BY yield DESC, campaign_id)
)
SELECT account_id, budget_id, campaign_id, place, need_30d, pool_30d,
       least(pool_30d, up_to) - least(pool_30d, up_to - need_30d) AS granted_30d
FROM served
