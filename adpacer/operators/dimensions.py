"""Current state of accounts, campaigns, budgets, settings and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.functions import automation
from adpacer.functions.columns import bool_text, micros, segment_id
from adpacer.operators.latest import latest_per_key, newest_snapshot


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """Current name, currency and manager shard of each account."""
    return newest_snapshot(accounts, ["customer_id"]).select(
        "customer_id",
        F.col("customer_descriptive_name").alias("account_name"),
        F.col("customer_currency_code").alias("currency_code"),
        F.col("source_suffix").alias("manager_id"),
        "load_date",
    )


def latest_fx_rates(fx_rates: DataFrame) -> DataFrame:
    """Newest rate of each (base, target) currency pair, zero rates included."""
    latest = latest_per_key(fx_rates, ["base_currency", "target_currency"],
                            [F.col("date").desc(), F.col("rate").desc()])
    return latest.select("base_currency", "target_currency", "date", "rate")


def latest_campaign_settings(settings: DataFrame, exact: bool = False) -> DataFrame:
    """Current feature flag and asset-automation flags of each campaign.

    With ``exact`` the flags match the automation type exactly; by default
    elements are matched as text, as the report has always read them.
    """
    current = newest_snapshot(settings, ["campaign_id"])
    raw = F.col("campaign_asset_automation_settings")
    url = automation.url_expansion_exact if exact else automation.url_expansion_enabled
    text = automation.text_customization_exact if exact else automation.text_customization_enabled
    return current.select(
        "campaign_id",
        bool_text("campaign_ai_max_setting_enable_ai_max").alias("is_ai_max"),
        url(raw).alias("url_expansion_enabled"),
        text(raw).alias("text_customization_enabled"),
        "load_date",
    )


def automation_flags_exact(settings: DataFrame) -> DataFrame:
    """Asset-automation flags matched on the exact automation type."""
    current = newest_snapshot(settings, ["campaign_id"])
    raw = F.col("campaign_asset_automation_settings")
    return current.select(
        "campaign_id",
        automation.url_expansion_exact(raw).alias("url_expansion_enabled"),
        automation.text_customization_exact(raw).alias("text_customization_enabled"),
    )


def latest_campaigns(campaigns: DataFrame, settings: DataFrame) -> DataFrame:
    """Current attributes of each campaign with budget and portfolio ids.

    ``settings`` is the output of ``latest_campaign_settings``; a missing
    settings row or a NULL flag reads as false.  Settings are reduced to one
    row per campaign before the join, so the join never multiplies rows.
    """
    current = newest_snapshot(campaigns, ["customer_id", "campaign_id"]).select(
        "customer_id", "campaign_id", "campaign_name",
        F.col("campaign_advertising_channel_type").alias("channel_type"),
        F.col("campaign_advertising_channel_sub_type").alias("channel_sub_type"),
        F.col("campaign_bidding_strategy_type").alias("bidding_strategy_type"),
        segment_id("campaign_campaign_budget", 3).alias("budget_id"),
        segment_id("campaign_bidding_strategy", 3).alias("strategy_id"),
        F.col("campaign_bidding_strategy").alias("portfolio_resource_name"),
    )
    flags = settings.select("campaign_id", "is_ai_max", "url_expansion_enabled", "text_customization_enabled")
    joined = current.join(flags, "campaign_id", "left")
    return joined.select(
        "customer_id", "campaign_id", "campaign_name", "channel_type", "channel_sub_type",
        "bidding_strategy_type", "budget_id", "strategy_id", "portfolio_resource_name",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c)
          for c in ("is_ai_max", "url_expansion_enabled", "text_customization_enabled")],
    )


def latest_budgets(budgets: DataFrame) -> DataFrame:
    """Current daily amount, name, delivery method and sharing of each budget."""
    current = newest_snapshot(budgets, ["customer_id", "campaign_budget_id"])
    return current.select(
        "customer_id",
        F.col("campaign_budget_id").alias("budget_id"),
        F.col("campaign_budget_name").alias("budget_name"),
        micros("campaign_budget_amount_micros").alias("daily_amount"),
        micros("campaign_budget_total_amount_micros").alias("total_amount"),
        F.col("campaign_budget_delivery_method").alias("delivery_method"),
        F.col("campaign_budget_explicitly_shared").alias("is_shared"),
    )


def latest_budget_periods(budget_settings: DataFrame) -> DataFrame:
    """Current period type of each budget."""
    current = newest_snapshot(budget_settings, ["campaign_budget_id"])
    return current.select(F.col("campaign_budget_id").alias("budget_id"),
                          F.col("campaign_budget_period").alias("period"))


def campaigns_by_budget(campaigns: DataFrame) -> DataFrame:
    """Current campaigns drawing on each account's budget, names joined.

    ``campaigns`` is the output of ``latest_campaigns``.  Names are joined
    with ', ' in name order, NULL names skipped and duplicates kept; the
    aggregate is combined map-side, so a budget shared by many campaigns is
    still merged in pieces.
    """
    return campaigns.groupBy("customer_id", "budget_id").agg(
        F.count("*").alias("campaign_count"),
        F.expr("listagg(campaign_name, ', ') WITHIN GROUP (ORDER BY campaign_name)").alias("campaign_names"),
    )
