-- Owned strategy rows tagged LOCAL plus accessible rows tagged MANAGER.
SELECT bidding_strategy_id AS strategy_id, bidding_strategy_name AS name, bidding_strategy_type AS type,
       coalesce(nullif(bidding_strategy_target_cpa_target_cpa_micros, 0),
                nullif(bidding_strategy_maximize_conversions_target_cpa_micros, 0)) / 1e6 AS target_cpa,
       coalesce(nullif(bidding_strategy_target_roas_target_roas, 0),
                nullif(bidding_strategy_maximize_conversion_value_target_roas, 0)) AS target_roas,
       'LOCAL' AS ownership
FROM strategies
UNION ALL
SELECT accessible_bidding_strategy_id, accessible_bidding_strategy_name, accessible_bidding_strategy_type,
       coalesce(nullif(accessible_bidding_strategy_target_cpa_target_cpa_micros, 0),
                nullif(accessible_bidding_strategy_max_conversions_target_cpa_micros, 0)) / 1e6,
       coalesce(nullif(accessible_bidding_strategy_target_roas_target_roas, 0),
                nullif(accessible_bidding_strategy_max_conversion_value_target_roas, 0)),
       'MANAGER'
FROM accessible_strategies
