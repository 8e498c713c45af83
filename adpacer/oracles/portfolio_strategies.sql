-- One union row per strategy id: owned first, then newest.
WITH srows AS (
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
)
SELECT * FROM portfolio
