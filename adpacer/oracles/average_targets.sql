-- Mean observed target per window, else the effective target.
WITH camps AS (
  SELECT customer_id, campaign_id, campaign_name, campaign_bidding_strategy,
         CASE WHEN regexp_full_match(split_part(campaign_campaign_budget, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_campaign_budget, '/', 4) AS BIGINT) END AS budget_id,
         CASE WHEN regexp_full_match(split_part(campaign_bidding_strategy, '/', 4), '[0-9]+')
              THEN TRY_CAST(split_part(campaign_bidding_strategy, '/', 4) AS BIGINT) END AS strategy_id
  FROM campaigns
  QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY load_date DESC, source_suffix) = 1
), srows AS (
  SELECT bidding_strategy_id AS strategy_id, bidding_strategy_name AS name, bidding_strategy_type AS type,
         coalesce(nullif(bidding_strategy_target_cpa_target_cpa_micros, 0),
                  nullif(bidding_strategy_maximize_conversions_target_cpa_micros, 0)) / 1e6 AS target_cpa,
         coalesce(nullif(bidding_strategy_target_roas_target_roas, 0),
                  nullif(bidding_strategy_maximize_conversion_value_target_roas, 0)) AS target_roas,
         'LOCAL' AS ownership, segments_date, load_date, source_suffix
  FROM strategies
  UNION ALL
  SELECT accessible_bidding_strategy_id, accessible_bidding_strategy_name, accessible_bidding_strategy_type,
         coalesce(nullif(accessible_bidding_strategy_target_cpa_target_cpa_micros, 0),
                  nullif(accessible_bidding_strategy_max_conversions_target_cpa_micros, 0)) / 1e6,
         coalesce(nullif(accessible_bidding_strategy_target_roas_target_roas, 0),
                  nullif(accessible_bidding_strategy_max_conversion_value_target_roas, 0)),
         'MANAGER', segments_date, load_date, source_suffix
  FROM accessible_strategies
), portfolio AS (
  SELECT strategy_id, name, type, target_cpa, target_roas, ownership FROM srows
  QUALIFY row_number() OVER (PARTITION BY strategy_id
      ORDER BY (ownership = 'LOCAL') DESC, segments_date DESC, load_date DESC, source_suffix,
               target_cpa DESC NULLS LAST, target_roas DESC NULLS LAST, name NULLS LAST, type NULLS LAST) = 1
), newest_campaign_metrics AS (
  SELECT source_suffix, segments_date, max(load_date) AS load_date FROM campaign_metrics GROUP BY ALL
), counted_campaign_metrics AS (
  SELECT x.* FROM campaign_metrics x JOIN newest_campaign_metrics USING (source_suffix, segments_date, load_date)
), trow AS (
  SELECT campaign_id, segments_date,
         coalesce(nullif(campaign_target_cpa_target_cpa_micros, 0),
                  nullif(campaign_maximize_conversions_target_cpa_micros, 0)) / 1e6 AS target_cpa,
         coalesce(nullif(campaign_target_roas_target_roas, 0),
                  nullif(campaign_maximize_conversion_value_target_roas, 0)) AS target_roas
  FROM counted_campaign_metrics
), targets AS (
  SELECT * FROM trow WHERE target_cpa IS NOT NULL OR target_roas IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_id
                             ORDER BY segments_date DESC, target_cpa DESC NULLS LAST, target_roas DESC NULLS LAST) = 1
), avg_targets AS (
  SELECT campaign_id,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN nullif(metrics_average_target_cpa_micros, 0) / 1e6 END) AS avg_cpa_30d,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN nullif(metrics_average_target_roas, 0) END) AS avg_roas_30d,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN nullif(metrics_average_target_cpa_micros, 0) / 1e6 END) AS avg_cpa_custom,
    avg(CASE WHEN segments_date BETWEEN DATE '2026-07-01' - 37 AND DATE '2026-07-01' - 7 THEN nullif(metrics_average_target_roas, 0) END) AS avg_roas_custom,
    avg(CASE WHEN segments_date >= DATE '2026-07-01' - 30 THEN metrics_search_budget_lost_impression_share END) AS budget_lost_30d
  FROM counted_campaign_metrics WHERE segments_date >= DATE '2026-07-01' - 100
  GROUP BY campaign_id
), bidding AS (
  SELECT c.customer_id, c.campaign_id, c.campaign_bidding_strategy IS NOT NULL AS is_portfolio, c.strategy_id,
         p.ownership, coalesce(p.ownership = 'LOCAL', false) AS is_local,
         coalesce(p.ownership = 'MANAGER', false) AS is_manager_owned,
         p.target_cpa AS portfolio_target_cpa, p.target_roas AS portfolio_target_roas,
         t.target_cpa AS campaign_target_cpa, t.target_roas AS campaign_target_roas,
         coalesce(p.target_cpa, t.target_cpa) AS effective_target_cpa,
         coalesce(p.target_roas, t.target_roas) AS effective_target_roas
  FROM camps c LEFT JOIN portfolio p ON p.strategy_id = c.strategy_id
  LEFT JOIN targets t ON t.campaign_id = c.campaign_id
), averages AS (
  SELECT b.customer_id, b.campaign_id,
         coalesce(a.avg_cpa_30d, b.effective_target_cpa) AS target_cpa_30d,
         coalesce(a.avg_roas_30d, b.effective_target_roas) AS target_roas_30d,
         coalesce(a.avg_cpa_custom, b.effective_target_cpa) AS target_cpa_custom,
         coalesce(a.avg_roas_custom, b.effective_target_roas) AS target_roas_custom
  FROM bidding b LEFT JOIN avg_targets a USING (campaign_id)
)
SELECT * FROM averages
