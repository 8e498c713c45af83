-- Budgets in use with the spend of all campaigns on them, in euros, summed under every manager of the account.
WITH budget AS ({latest_budgets}), spend AS ({rolling_metrics_deduped}), account AS ({latest_accounts}), rate AS ({latest_fx_rates}),
campaign AS (
  SELECT customer_id, campaign_id, TRY_CAST(string_split(campaign_campaign_budget, '/')[4] AS BIGINT) AS budget_id FROM campaigns
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY load_date DESC, source_suffix) = 1
), used AS (
  SELECT b.customer_id, b.budget_id, any_value(daily_amount) * 30 AS budget, coalesce(sum(cost_30d), 0) AS spend
  FROM budget b JOIN campaign c USING (customer_id, budget_id) LEFT JOIN spend USING (customer_id, campaign_id)
  WHERE daily_amount IS NOT NULL GROUP BY b.customer_id, b.budget_id
), rated AS (
  SELECT used.*, nullif(rate, 0) AS rate
  FROM used LEFT JOIN account USING (customer_id) LEFT JOIN rate ON base_currency = currency_code AND target_currency = 'EUR'
)
SELECT source_suffix AS manager_id, count(*) AS budgets, count(*) - count(rate) AS budgets_without_rate,
       sum(budget / rate) AS budget_30d_eur, sum(spend / rate) AS spend_30d_eur, sum(budget / rate) - sum(spend / rate) AS headroom_30d_eur
FROM (SELECT DISTINCT source_suffix, customer_id FROM accounts) JOIN rated USING (customer_id)
GROUP BY source_suffix
