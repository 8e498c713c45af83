-- Current budget rows per account and budget id.
SELECT customer_id, campaign_budget_id AS budget_id, campaign_budget_name AS budget_name,
       campaign_budget_amount_micros / 1e6 AS daily_amount,
       campaign_budget_total_amount_micros / 1e6 AS total_amount,
       campaign_budget_delivery_method AS delivery_method,
       campaign_budget_explicitly_shared AS is_shared
FROM budgets
QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_budget_id ORDER BY load_date DESC, source_suffix) = 1
