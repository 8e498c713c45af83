-- Current period type per budget id.
SELECT campaign_budget_id AS budget_id, campaign_budget_period AS period
FROM budget_settings
QUALIFY row_number() OVER (PARTITION BY campaign_budget_id ORDER BY load_date DESC, source_suffix) = 1
