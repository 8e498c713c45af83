"""Business measures derived per campaign or per recommendation.

Every ratio returns NULL for a NULL or zero divisor, and every difference
is NULL when either side is.  Inputs are the reduced tables of
``adpacer.operators``: one row per key on each side of each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.config import Config
from adpacer.functions.columns import ratio
from adpacer.operators.joins import bounded_broadcast
from adpacer.operators.recommendations import match_campaigns, with_rank


def campaign_bidding_targets(campaigns: DataFrame, portfolios: DataFrame, targets: DataFrame) -> DataFrame:
    """Portfolio flags and effective targets: the portfolio's, else the campaign's."""
    p = portfolios.select("strategy_id", "ownership",
                          F.col("target_cpa").alias("portfolio_target_cpa"),
                          F.col("target_roas").alias("portfolio_target_roas"))
    t = targets.select("campaign_id", F.col("target_cpa").alias("campaign_target_cpa"),
                       F.col("target_roas").alias("campaign_target_roas"))
    c = campaigns.select("customer_id", "campaign_id", "strategy_id", "portfolio_resource_name")
    j = c.join(p, "strategy_id", "left").join(t, "campaign_id", "left")
    return j.select(
        "customer_id", "campaign_id",
        F.col("portfolio_resource_name").isNotNull().alias("is_portfolio"),
        "strategy_id", "ownership",
        F.coalesce(F.col("ownership") == "LOCAL", F.lit(False)).alias("is_local"),
        F.coalesce(F.col("ownership") == "MANAGER", F.lit(False)).alias("is_manager_owned"),
        "portfolio_target_cpa", "portfolio_target_roas", "campaign_target_cpa", "campaign_target_roas",
        F.coalesce("portfolio_target_cpa", "campaign_target_cpa").alias("effective_target_cpa"),
        F.coalesce("portfolio_target_roas", "campaign_target_roas").alias("effective_target_roas"),
    )


def average_targets(bidding: DataFrame, auction: DataFrame) -> DataFrame:
    """Per window, the mean observed target, otherwise the effective target."""
    a = auction.select("campaign_id", "avg_target_cpa_30d", "avg_target_roas_30d",
                       "avg_target_cpa_custom", "avg_target_roas_custom")
    j = bidding.join(a, "campaign_id", "left")
    return j.select(
        "customer_id", "campaign_id",
        F.coalesce("avg_target_cpa_30d", "effective_target_cpa").alias("target_cpa_30d"),
        F.coalesce("avg_target_roas_30d", "effective_target_roas").alias("target_roas_30d"),
        F.coalesce("avg_target_cpa_custom", "effective_target_cpa").alias("target_cpa_custom"),
        F.coalesce("avg_target_roas_custom", "effective_target_roas").alias("target_roas_custom"),
    )


def efficiency_columns(prefix_cost: str, value: str, conv: str, impr: str, views: str, suffix: str):
    return [
        ratio(value, prefix_cost).alias(f"roas_{suffix}"),
        ratio(prefix_cost, conv).alias(f"cpa_{suffix}"),
        (ratio(prefix_cost, impr) * 1000).alias(f"cpm_{suffix}"),
        ratio(prefix_cost, views).alias(f"cpv_{suffix}"),
    ]


def campaign_efficiency(rolling: DataFrame, auction: DataFrame) -> DataFrame:
    """ROAS, CPA, CPM and CPV for 30 days and the custom range."""
    a = auction.select("campaign_id", "video_views_30d", "video_views_custom")
    j = rolling.join(a, "campaign_id", "left")
    return j.select(
        "customer_id", "campaign_id",
        *efficiency_columns("cost_30d", "value_30d", "conversions_30d", "impressions_30d", "video_views_30d", "30d"),
        *efficiency_columns("custom_cost", "custom_value", "custom_conversions", "custom_impressions",
                            "video_views_custom", "custom"),
    )


def target_gaps(avg_targets: DataFrame, efficiency: DataFrame) -> DataFrame:
    """Actual 30-day ROAS and CPA minus the 30-day target."""
    e = efficiency.select("customer_id", "campaign_id", "roas_30d", "cpa_30d")
    j = avg_targets.join(e, ["customer_id", "campaign_id"], "left")
    return j.select("customer_id", "campaign_id",
                    (F.col("roas_30d") - F.col("target_roas_30d")).alias("roas_gap"),
                    (F.col("cpa_30d") - F.col("target_cpa_30d")).alias("cpa_gap"))


def budget_pacing_rows(campaigns: DataFrame, budgets: DataFrame, rolling: DataFrame, cfg: Config) -> DataFrame:
    """Pacing of each campaign whose budget row exists, with its 30-day cost."""
    c = campaigns.select("customer_id", "campaign_id", "budget_id")
    b = budgets.select("customer_id", "budget_id", F.col("daily_amount").alias("daily_budget"))
    r = rolling.select("customer_id", "campaign_id", "yesterday_cost", "cost_30d")
    j = c.join(b, ["customer_id", "budget_id"], "inner").join(r, ["customer_id", "campaign_id"], "left")
    budget_30d = F.col("daily_budget") * cfg.long_window
    return j.select(
        "customer_id", "campaign_id", "budget_id", "daily_budget", "yesterday_cost",
        ratio("yesterday_cost", "daily_budget").alias("used_fraction"),
        budget_30d.alias("budget_30d"),
        (budget_30d - F.col("cost_30d")).alias("headroom_30d"),
        "cost_30d",
    )


PACING_COLUMNS = ["customer_id", "campaign_id", "budget_id", "daily_budget", "yesterday_cost",
                  "used_fraction", "budget_30d", "headroom_30d"]


def shared_budget_usage(pacing: DataFrame) -> DataFrame:
    """Yesterday's spend of all campaigns on a budget shared by two or more."""
    g = pacing.groupBy("customer_id", "budget_id").agg(
        F.count("*").alias("campaign_count"),
        F.max("daily_budget").alias("daily_budget"),
        F.sum("yesterday_cost").alias("total_yesterday_cost"),
    ).where(F.col("campaign_count") >= 2)
    return g.select("customer_id", "budget_id", "campaign_count", "daily_budget", "total_yesterday_cost",
                    ratio("total_yesterday_cost", "daily_budget").alias("used_fraction"))


def weekly_uplift(impact: DataFrame, *kept: str) -> DataFrame:
    """Extra weekly cost, conversions and value: potential minus base; ``kept`` columns stay."""
    return impact.select(
        "recommendation_id", *kept,
        (F.col("potential_cost") - F.col("base_cost")).alias("weekly_cost_increase"),
        (F.col("potential_conversions") - F.col("base_conversions")).alias("new_weekly_conversions"),
        (F.col("potential_value") - F.col("base_value")).alias("weekly_value_increase"),
    )


def forecast_efficiency(impact: DataFrame) -> DataFrame:
    """CPA and ROAS of the base and potential forecasts; deltas base minus potential."""
    base_cpa, pot_cpa = ratio("base_cost", "base_conversions"), ratio("potential_cost", "potential_conversions")
    base_roas, pot_roas = ratio("base_value", "base_cost"), ratio("potential_value", "potential_cost")
    return impact.select(
        "recommendation_id", base_cpa.alias("base_cpa"), pot_cpa.alias("potential_cpa"),
        base_roas.alias("base_roas"), pot_roas.alias("potential_roas"),
        (base_cpa - pot_cpa).alias("cpa_delta"), (base_roas - pot_roas).alias("roas_delta"),
    )


def target_rates(fx: DataFrame, cfg: Config) -> DataFrame:
    """Latest rate of each currency to the target currency, one row per currency.

    ``fx`` is ``latest_fx_rates``.  The table is broadcast when its size is
    within the configured bound (it has at most one row per currency).
    """
    rates = fx.where(F.col("target_currency") == cfg.target_currency).select(
        F.col("base_currency").alias("currency_code"), "rate")
    return bounded_broadcast(rates, cfg.broadcast_row_limit)


def report_base(values: DataFrame, campaigns: DataFrame, accounts: DataFrame, rates: DataFrame,
                cfg: Config) -> DataFrame:
    """The matched, ranked report rows with every recommendation-level value.

    ``values`` is ``recommendation_values``; the result adds the campaign's
    attributes, the account's name, shard, currency and latest rate, the
    rank within the campaign and the weekly uplift.  Every report draws on
    this one frame.
    """
    matched = with_rank(match_campaigns(values, campaigns, accounts, cfg))
    j = matched.join(rates, "currency_code", "left")
    return j.select(
        "*",
        (F.col("potential_cost") - F.col("base_cost")).alias("weekly_cost_increase"),
        (F.col("potential_conversions") - F.col("base_conversions")).alias("new_weekly_conversions"),
        (F.col("potential_value") - F.col("base_value")).alias("weekly_value_increase"),
    )


def projected_value(base: DataFrame, rolling: DataFrame, cfg: Config) -> DataFrame:
    """Potential conversions valued at the campaign's observed value per conversion."""
    r = rolling.select(F.col("customer_id").alias("account_id"), "campaign_id",
                       "value_30d", "conversions_30d", "custom_value", "custom_conversions")
    j = base.select("recommendation_id", "account_id", "campaign_id", "potential_conversions").join(
        r, ["account_id", "campaign_id"], "left")
    pc = F.col("potential_conversions")
    return j.select(
        "recommendation_id",
        (ratio("value_30d", "conversions_30d") * (pc * (cfg.long_window / 7))).alias("value_30d_projected"),
        (ratio("custom_value", "custom_conversions") * (pc * cfg.custom_weeks)).alias("value_custom_projected"),
    )


def target_currency_amounts(base: DataFrame) -> DataFrame:
    """Report amounts divided by the latest rate (local units per target unit)."""
    return base.select(
        "recommendation_id", "currency_code", "rate",
        ratio("current_budget", "rate").alias("current_budget_eur"),
        ratio("new_budget", "rate").alias("new_budget_eur"),
        ratio("base_value", "rate").alias("base_value_eur"),
        ratio("potential_value", "rate").alias("potential_value_eur"),
        ratio("weekly_cost_increase", "rate").alias("weekly_cost_increase_eur"),
    )


def with_targets(base: DataFrame, bidding: DataFrame) -> DataFrame:
    """Report rows with the campaign's effective targets and the proposed ones."""
    b = bidding.select(F.col("customer_id").alias("account_id"), "campaign_id",
                       "effective_target_cpa", "effective_target_roas")
    j = base.join(b, ["account_id", "campaign_id"], "left")
    return j.select("*",
                    (F.col("effective_target_cpa") * F.col("cpa_multiplier")).alias("new_target_cpa"),
                    (F.col("effective_target_roas") * F.col("roas_multiplier")).alias("new_target_roas"))


def recommended_targets(base: DataFrame, bidding: DataFrame) -> DataFrame:
    """Effective target times the recommended multiplier."""
    return with_targets(base, bidding).select(
        "recommendation_id", "cpa_multiplier", "roas_multiplier", "new_target_cpa", "new_target_roas")


def with_donor(rows: DataFrame, budgets: DataFrame, periods: DataFrame, by_budget: DataFrame) -> DataFrame:
    """Rows with the donor budget named by their move payload.

    The donor's budget row is looked up in the recipient's account; its
    period by the donor id alone, so it can exist without the budget row.
    Rows without a donor id get NULL donor columns.
    """
    b = budgets.select(F.col("customer_id").alias("account_id"), F.col("budget_id").alias("donor_budget_id"),
                       F.col("budget_name").alias("donor_name"), F.col("delivery_method").alias("donor_delivery_method"),
                       F.col("is_shared").alias("donor_is_shared"), F.col("daily_amount").alias("donor_amount"))
    p = periods.select(F.col("budget_id").alias("donor_budget_id"), F.col("period").alias("donor_period"))
    c = by_budget.select(F.col("customer_id").alias("account_id"), F.col("budget_id").alias("donor_budget_id"),
                         F.col("campaign_names").alias("donor_campaigns"))
    return (rows.join(b, ["account_id", "donor_budget_id"], "left")
            .join(p, "donor_budget_id", "left")
            .join(c, ["account_id", "donor_budget_id"], "left"))


def reallocation_rows(base: DataFrame, budgets: DataFrame, periods: DataFrame, by_budget: DataFrame) -> DataFrame:
    """Move-unused-budget report rows with their donor and recipient budgets."""
    move = base.where(F.col("recommendation_type") == "MOVE_UNUSED_BUDGET").select(
        "recommendation_id", "account_id", "campaign_id", F.col("budget_id").alias("recipient_budget_id"),
        "donor_budget_id", "current_budget", "new_budget")
    return with_donor(move, budgets, periods, by_budget)


REALLOCATION_COLUMNS = ["recommendation_id", "donor_budget_id", "donor_name", "donor_period", "donor_delivery_method",
                        "donor_is_shared", "donor_amount", "donor_campaigns"]
