"""The daily recommendation report: one 104-column row per current recommendation.

Recommendation-level values (forecast, budgets, payloads, link id) come
from one projection over the current recommendations; campaign-, budget-,
account- and portfolio-level values come from tables already reduced to one
row per key, so no join multiplies rows.  The final projection names and
orders all columns in one ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.functions import links
from adpacer.functions.columns import ratio
from adpacer.plans.measures import with_donor
from adpacer.plans.pipeline import DailyTables


def recommendation_report(t: DailyTables) -> DataFrame:
    cfg = t.cfg
    base = t.report_base.withColumn(
        "currency_code_global", F.when(F.col("rate").isNotNull(), F.lit(cfg.target_currency)))
    budget = t.latest_budgets.select(
        F.col("customer_id").alias("_b_account"), F.col("budget_id").alias("_b_id"), "budget_name",
        "daily_amount", "total_amount", "delivery_method", "is_shared")
    period = t.latest_budget_periods.select(F.col("budget_id").alias("_p_id"), F.col("period").alias("budget_period"))
    bidding = t.campaign_bidding_targets.select(
        F.col("customer_id").alias("account_id"), "campaign_id", "is_portfolio", "ownership", "is_local",
        "is_manager_owned", "effective_target_cpa", "effective_target_roas")
    portfolio = t.portfolio_strategies.select("strategy_id", F.col("name").alias("portfolio_name"))
    rolling = t.rolling_metrics.withColumnRenamed("customer_id", "account_id")
    auction = t.auction_metrics.drop("target_cpa", "target_roas")

    j = (base
         .join(budget, (F.col("account_id") == F.col("_b_account")) & (F.col("budget_id") == F.col("_b_id")), "left")
         .join(period, F.col("_b_id") == F.col("_p_id"), "left")
         .join(bidding, ["account_id", "campaign_id"], "left")
         .join(portfolio, "strategy_id", "left")
         .join(rolling, ["account_id", "campaign_id"], "left")
         .join(auction, "campaign_id", "left"))
    j = with_donor(j, t.latest_budgets, t.latest_budget_periods, t.campaigns_by_budget)

    c = F.col
    avg_roas_30 = F.coalesce(c("avg_target_roas_30d"), c("effective_target_roas"))
    avg_cpa_30 = F.coalesce(c("avg_target_cpa_30d"), c("effective_target_cpa"))
    weekly_cost = c("potential_cost") - c("base_cost")
    base_cpa, pot_cpa = ratio("base_cost", "base_conversions"), ratio("potential_cost", "potential_conversions")
    base_roas, pot_roas = ratio("base_value", "base_cost"), ratio("potential_value", "potential_cost")
    null_long = F.lit(None).cast("long")
    budget_30 = c("daily_amount") * cfg.long_window
    return j.select(
        c("rank").alias("recommendationNumber"),
        c("manager_id").alias("mccId"),
        c("account_id").alias("accountId"),
        c("account_name").alias("accountName"),
        c("run_ts").alias("timestamp"),
        c("recommendation_id").alias("recommendationId"),
        c("recommendation_type").alias("recommendationType"),
        links.details_url(cfg.link_base_url, "link_id").alias("recommendationsDetailsUrl"),
        links.campaign_url(cfg.link_base_url, "campaign_id", "link_id").alias("campaignUrl"),
        c("campaign_id").alias("campaignId"),
        c("campaign_name").alias("campaignName"),
        c("channel_type").alias("campaignType"),
        c("channel_sub_type").alias("campaignSubType"),
        c("is_ai_max").alias("campaignIsAiMax"),
        c("text_customization_enabled").alias("campaignAiMaxTextCustomizationEnabled"),
        c("url_expansion_enabled").alias("campaignAiMaxFinalUrlExpansionEnabled"),
        c("currency_code").alias("currencyCode"),
        c("currency_code_global").alias("currencyCodeGlobal"),
        c("budget_name").alias("campaignBudgetName"),
        c("daily_amount").alias("campaignBudgetAmount"),
        c("total_amount").alias("campaignBudgetTotalAmount"),
        c("delivery_method").alias("campaignBudgetDeliveryMethod"),
        c("budget_period").alias("campaignBudgetType"),
        c("is_shared").alias("campaignBudgetIsShared"),
        F.coalesce(c("is_portfolio"), c("portfolio_resource_name").isNotNull()).alias("campaignIsPortfolioBiddingStrategy"),
        c("portfolio_name").alias("campaignPortfolioBiddingStrategyName"),
        c("portfolio_resource_name").alias("portfolioStrategyResourceName"),
        c("ownership").alias("portfolioOwnerId"),
        F.coalesce(c("is_local"), F.lit(False)).alias("isLocallyOwnedPortfolio"),
        F.coalesce(c("is_manager_owned"), F.lit(False)).alias("campaignPortfolioIsManagerOwned"),
        c("bidding_strategy_type").alias("campaignBiddingStrategyType"),
        c("effective_target_roas").alias("campaignBiddingTargetRoas"),
        c("effective_target_cpa").alias("campaignBiddingTargetCpa"),
        c("yesterday_cost").alias("campaignStatsYesterdayCost"),
        c("cost_7d").alias("campaignStats7DaysCost"),
        c("cost_30d").alias("campaign30DaysCost"),
        c("value_30d").alias("campaign30DaysConversionsValue"),
        c("conversions_30d").alias("campaign30DaysConversions"),
        ratio("value_30d", "cost_30d").alias("campaign30DaysRoas"),
        ratio("cost_30d", "conversions_30d").alias("campaign30DaysCpa"),
        (ratio("cost_30d", "impressions_30d") * 1000).alias("campaign30DaysAvgCpm"),
        ratio("cost_30d", "video_views_30d").alias("campaign30DaysAvgCpv"),
        null_long.alias("campaign30DaysUniqueUsers"),
        avg_roas_30.alias("campaign30DaysAvgTargetRoas"),
        avg_cpa_30.alias("campaign30DaysAvgTargetCpa"),
        c("rank_lost_30d").alias("campaign30DaysSearchRankLostImpressionShare"),
        c("budget_lost_30d").alias("campaign30DaysSearchBudgetLostImpressionShare"),
        null_long.alias("campaign30DaysTargetChangesCount"),
        c("custom_cost").alias("campaignCustomRangeCost"),
        c("custom_value").alias("campaignCustomRangeConversionsValue"),
        c("custom_conversions").alias("campaignCustomRangeConversions"),
        ratio("custom_value", "custom_cost").alias("campaignCustomRangeRoas"),
        ratio("custom_cost", "custom_conversions").alias("campaignCustomRangeCpa"),
        (ratio("custom_cost", "custom_impressions") * 1000).alias("campaignCustomRangeAvgCpm"),
        ratio("custom_cost", "video_views_custom").alias("campaignCustomRangeAvgCpv"),
        null_long.alias("campaignCustomRangeUniqueUsers"),
        F.coalesce(c("avg_target_roas_custom"), c("effective_target_roas")).alias("campaignCustomRangeAvgTargetRoas"),
        F.coalesce(c("avg_target_cpa_custom"), c("effective_target_cpa")).alias("campaignCustomRangeAvgTargetCpa"),
        F.date_sub(F.lit(cfg.as_of), cfg.custom_start).alias("campaignCustomRangeStartDate"),
        F.date_sub(F.lit(cfg.as_of), cfg.custom_end).alias("campaignCustomRangeEndDate"),
        c("rank_lost_custom").alias("campaignCustomRangeSearchRankLostImpressionShare"),
        c("budget_lost_custom").alias("campaignCustomRangeSearchBudgetLostImpressionShare"),
        c("current_budget").alias("recommendationCurrentBudgetAmount"),
        ratio("current_budget", "rate").alias("recommendationCurrentBudgetAmountGlobal"),
        c("new_budget").alias("recommendationNewBudgetAmount"),
        ratio("new_budget", "rate").alias("recommendationNewBudgetAmountGlobal"),
        (c("effective_target_cpa") * c("cpa_multiplier")).alias("recommendationNewTargetCpa"),
        (c("effective_target_roas") * c("roas_multiplier")).alias("recommendationNewTargetRoas"),
        c("base_cost").alias("recommendationBaseCost"),
        c("potential_cost").alias("recommendationPotentialCost"),
        c("base_clicks").alias("recommendationBaseClicks"),
        c("potential_clicks").alias("recommendationPotentialClicks"),
        c("base_conversions").alias("recommendationBaseConversions"),
        c("potential_conversions").alias("recommendationPotentialConversions"),
        c("base_value").alias("recommendationBaseConversionsValue"),
        ratio("base_value", "rate").alias("recommendationBaseConversionsValueGlobal"),
        c("potential_value").alias("recommendationPotentialConversionsValue"),
        ratio("potential_value", "rate").alias("recommendationPotentialConversionsValueGlobal"),
        base_cpa.alias("recommendationBaseCpa"),
        pot_cpa.alias("recommendationPotentialCpa"),
        base_roas.alias("recommendationBaseRoas"),
        pot_roas.alias("recommendationPotentialRoas"),
        c("base_impressions").alias("recommendationBaseImpressions"),
        c("potential_impressions").alias("recommendationPotentialImpressions"),
        c("base_video_views").alias("recommendationBaseVideoViews"),
        c("potential_video_views").alias("recommendationPotentialVideoViews"),
        (ratio("value_30d", "conversions_30d") * (c("potential_conversions") * (cfg.long_window / 7)))
        .alias("campaignCalculated30DaysPotentialConversionValue"),
        (ratio("custom_value", "custom_conversions") * (c("potential_conversions") * cfg.custom_weeks))
        .alias("campaignCalculatedCustomRangePotentialConversionValue"),
        ratio("yesterday_cost", "daily_amount").alias("campaignPercentageOfBudgetUsedYesterday"),
        weekly_cost.alias("weeklyCostIncrease"),
        ratio(weekly_cost, "rate").alias("weeklyCostIncreaseGlobal"),
        (c("potential_conversions") - c("base_conversions")).alias("newWeeklyConversions"),
        budget_30.alias("dailyBudget30Days"),
        (budget_30 - c("cost_30d")).alias("dailyBudgetDelta"),
        (ratio("value_30d", "cost_30d") - avg_roas_30).alias("targetRoasDelta"),
        (ratio("cost_30d", "conversions_30d") - avg_cpa_30).alias("targetCpaDelta"),
        (base_cpa - pot_cpa).alias("recommendationCpaDelta"),
        (base_roas - pot_roas).alias("recommendationRoasDelta"),
        c("donor_campaigns").alias("moveBudgetSourceCampaigns"),
        c("donor_name").alias("moveBudgetSourceBudgetName"),
        c("donor_period").alias("moveBudgetSourceBudgetType"),
        c("donor_delivery_method").alias("moveBudgetSourceBudgetDeliveryMethod"),
        c("donor_is_shared").alias("moveBudgetSourceBudgetIsShared"),
        c("donor_amount").alias("moveBudgetSourceBudgetAmount"),
    )
