"""Declared schemas of the input tables.

Every column is nullable.  The ten export families carry the delivering
manager shard (``source_suffix``) and the ingestion day (``load_date``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, DT, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.DateType(), T.TimestampType()

COMMON = [("source_suffix", S), ("load_date", DT)]


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ACCOUNTS = _struct([("customer_id", L), ("customer_descriptive_name", S), ("customer_currency_code", S)] + COMMON)

CAMPAIGNS = _struct([
    ("customer_id", L), ("campaign_id", L), ("campaign_name", S),
    ("campaign_advertising_channel_type", S), ("campaign_advertising_channel_sub_type", S),
    ("campaign_bidding_strategy_type", S), ("campaign_campaign_budget", S), ("campaign_bidding_strategy", S),
] + COMMON)

BUDGETS = _struct([
    ("customer_id", L), ("campaign_budget_id", L), ("campaign_budget_name", S),
    ("campaign_budget_amount_micros", L), ("campaign_budget_total_amount_micros", L),
    ("campaign_budget_delivery_method", S), ("campaign_budget_explicitly_shared", B),
] + COMMON)

BUDGET_SETTINGS = _struct([("campaign_budget_id", L), ("campaign_budget_period", S)] + COMMON)

CAMPAIGN_SETTINGS = _struct([
    ("campaign_id", L), ("campaign_ai_max_setting_enable_ai_max", S), ("campaign_asset_automation_settings", S),
] + COMMON)

CAMPAIGN_STATS = _struct([
    ("customer_id", L), ("campaign_id", L), ("segments_date", DT), ("segments_device", S),
    ("segments_ad_network_type", S), ("metrics_cost_micros", L), ("metrics_conversions", D),
    ("metrics_conversions_value", D), ("metrics_impressions", L),
] + COMMON)

CAMPAIGN_METRICS = _struct([
    ("segments_date", DT), ("campaign_id", L),
    ("campaign_target_cpa_target_cpa_micros", L), ("campaign_target_roas_target_roas", D),
    ("campaign_maximize_conversions_target_cpa_micros", L), ("campaign_maximize_conversion_value_target_roas", D),
    ("metrics_average_target_cpa_micros", L), ("metrics_average_target_roas", D),
    ("metrics_search_rank_lost_impression_share", D), ("metrics_search_budget_lost_impression_share", D),
    ("metrics_video_trueview_views", L),
] + COMMON)

STRATEGIES = _struct([
    ("segments_date", DT), ("bidding_strategy_id", L), ("bidding_strategy_name", S), ("bidding_strategy_type", S),
    ("bidding_strategy_target_cpa_target_cpa_micros", L), ("bidding_strategy_target_roas_target_roas", D),
    ("bidding_strategy_maximize_conversions_target_cpa_micros", L),
    ("bidding_strategy_maximize_conversion_value_target_roas", D),
] + COMMON)

ACCESSIBLE_STRATEGIES = _struct([
    ("segments_date", DT), ("accessible_bidding_strategy_id", L), ("accessible_bidding_strategy_name", S),
    ("accessible_bidding_strategy_type", S), ("accessible_bidding_strategy_owner_customer_id", L),
    ("accessible_bidding_strategy_target_cpa_target_cpa_micros", L),
    ("accessible_bidding_strategy_target_roas_target_roas", D),
    ("accessible_bidding_strategy_max_conversions_target_cpa_micros", L),
    ("accessible_bidding_strategy_max_conversion_value_target_roas", D),
] + COMMON)

RECOMMENDATIONS = _struct([
    ("recommendation_resource_name", S), ("recommendation_type", S), ("recommendation_campaign", S),
    ("recommendation_campaigns", S), ("recommendation_impact", S),
    ("recommendation_campaign_budget_recommendation", S),
    ("recommendation_forecasting_campaign_budget_recommendation", S),
    ("recommendation_marginal_roi_campaign_budget_recommendation", S),
    ("recommendation_move_unused_budget_recommendation", S),
    ("recommendation_raise_target_cpa_recommendation", S),
    ("recommendation_lower_target_roas_recommendation", S),
] + COMMON)

FX_RATES = _struct([("date", DT), ("base_currency", S), ("target_currency", S), ("rate", D)])

FX_BATCHES = _struct([
    ("batch_id", L), ("fetched_at", TS), ("base_currency", S), ("start_date", S), ("body", S),
])

# Table name -> declared schema, for every input the jobs read.
TABLES = {
    "accounts": ACCOUNTS,
    "campaigns": CAMPAIGNS,
    "budgets": BUDGETS,
    "budget_settings": BUDGET_SETTINGS,
    "campaign_settings": CAMPAIGN_SETTINGS,
    "campaign_stats": CAMPAIGN_STATS,
    "campaign_metrics": CAMPAIGN_METRICS,
    "strategies": STRATEGIES,
    "accessible_strategies": ACCESSIBLE_STRATEGIES,
    "recommendations": RECOMMENDATIONS,
    "fx_rates": FX_RATES,
    "fx_batches": FX_BATCHES,
    "fx_currency_batches": FX_BATCHES,
}
