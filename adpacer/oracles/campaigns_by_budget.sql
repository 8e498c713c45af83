-- Current campaigns grouped by account and budget id.
WITH cur AS (
  SELECT customer_id, campaign_name,
         CASE WHEN regexp_full_match(split_part(campaign_campaign_budget, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_campaign_budget, '/', 4) AS BIGINT) END AS budget_id
  FROM campaigns
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY load_date DESC, source_suffix) = 1
)
SELECT customer_id, budget_id, count(*) AS campaign_count,
       string_agg(campaign_name, ', ' ORDER BY campaign_name) AS campaign_names
FROM cur GROUP BY customer_id, budget_id
