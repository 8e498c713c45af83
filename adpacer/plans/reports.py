"""Dashboard tables built from the report's reduced inputs.

``base`` is ``measures.report_base``: one row per report row with its rank,
budgets, forecast, uplift and rate.  Campaign figures repeat on every
recommendation of the campaign, and a shared budget on every campaign that
uses it, so these tables reduce to one row per campaign (or account, or
manager) before summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.config import BUDGET_TYPES, Config, TARGET_TYPES
from adpacer.functions.columns import ratio
from adpacer.operators.latest import latest_per_key
from adpacer.plans.measures import with_targets


def budget_limited_campaigns(base: DataFrame, auction: DataFrame) -> DataFrame:
    """Per campaign, its best-ranked budget recommendation and the weekly uplift."""
    rows = base.where(F.col("recommendation_type").isin(*BUDGET_TYPES))
    best = latest_per_key(rows, ["campaign_id"], [F.col("rank").asc(), F.col("recommendation_id").asc()])
    j = best.join(auction.select("campaign_id", "budget_lost_30d"), "campaign_id", "left")
    return j.select("campaign_id", "account_id", "recommendation_id", "recommendation_type",
                    "current_budget", "new_budget",
                    F.col("new_weekly_conversions").alias("conversion_uplift"),
                    F.col("weekly_value_increase").alias("value_uplift"), "budget_lost_30d")


def spend_vs_budget(base: DataFrame, pacing: DataFrame) -> DataFrame:
    """Spend against budget once per campaign that has recommendations."""
    camps = base.select("account_id", "campaign_id").distinct()
    p = pacing.select(F.col("customer_id").alias("account_id"), "campaign_id", "budget_id", "daily_budget",
                      "yesterday_cost", "used_fraction", "cost_30d", "budget_30d", "headroom_30d")
    return camps.join(p, ["account_id", "campaign_id"], "left").select(
        "account_id", "campaign_id", "budget_id", "daily_budget", "yesterday_cost", "used_fraction",
        "cost_30d", "budget_30d", "headroom_30d")


def budget_reallocations(reallocations: DataFrame) -> DataFrame:
    """Each move recommendation's donor, recipient and daily amount to move.

    ``reallocations`` is ``measures.reallocation_rows``.
    """
    return reallocations.select("recommendation_id", "account_id", "campaign_id", "recipient_budget_id",
                                "donor_budget_id", "donor_name", "donor_amount",
                                (F.col("new_budget") - F.col("current_budget")).alias("amount_moved"))


def target_adjustments(base: DataFrame, bidding: DataFrame, efficiency: DataFrame) -> DataFrame:
    """Current, actual and proposed target of each bid-target recommendation."""
    rows = with_targets(base.where(F.col("recommendation_type").isin(*TARGET_TYPES)), bidding)
    e = efficiency.select(F.col("customer_id").alias("account_id"), "campaign_id", "cpa_30d", "roas_30d")
    j = rows.join(e, ["account_id", "campaign_id"], "left")
    is_cpa = F.col("recommendation_type") == "RAISE_TARGET_CPA"

    def pick(cpa: str, roas: str):
        return F.when(is_cpa, F.col(cpa)).otherwise(F.col(roas))

    return j.select("recommendation_id", "account_id", "campaign_id", "recommendation_type",
                    pick("effective_target_cpa", "effective_target_roas").alias("current_target"),
                    pick("cpa_30d", "roas_30d").alias("actual"),
                    pick("new_target_cpa", "new_target_roas").alias("proposed"),
                    pick("cpa_multiplier", "roas_multiplier").alias("multiplier"))


def account_rollup(base: DataFrame, rolling: DataFrame, managers: list[str] | None = None,
                   accounts: list[int] | None = None, shards: DataFrame | None = None) -> DataFrame:
    """Per account: 30-day spend and top-ranked weekly uplift in the target currency.

    Spend counts each report campaign once; uplift sums only rank-1 rows;
    ``rows_without_rate`` counts report rows whose account has no usable rate.
    ``managers`` and ``accounts`` optionally restrict the rollup to the
    accounts of some manager shards or to some account ids.  An account may
    belong to several managers, so ``managers`` needs the accounts table as
    ``shards``.
    """
    if managers is not None:
        if shards is None:
            raise ValueError("filtering by manager needs the accounts table as shards")
        members = shards.where(F.col("source_suffix").isin(*managers)).select(F.col("customer_id").alias("account_id"))
        base = base.join(members, "account_id", "left_semi")
    if accounts is not None:
        base = base.where(F.col("account_id").isin(*accounts))
    top = F.col("rank") == 1
    per_account = base.groupBy("account_id").agg(
        F.first("rate", ignorenulls=True).alias("rate"),
        F.sum(F.when(top, ratio("weekly_cost_increase", "rate"))).alias("weekly_cost_increase_eur"),
        F.sum(F.when(top, F.col("new_weekly_conversions"))).alias("weekly_conversions"),
        F.sum(F.when(F.col("rate").isNull() | (F.col("rate") == 0), F.lit(1)).otherwise(F.lit(0)))
        .cast("long").alias("rows_without_rate"),
    )
    camps = (base.select("account_id", "campaign_id", "rate").dropDuplicates(["account_id", "campaign_id"])
             .join(rolling.select(F.col("customer_id").alias("account_id"), "campaign_id", "cost_30d"),
                   ["account_id", "campaign_id"], "left")
             .groupBy("account_id").agg(
                 F.count("*").alias("campaigns"),
                 F.sum(ratio("cost_30d", "rate")).alias("spend_30d_eur")))
    return per_account.join(camps, "account_id").select(
        "account_id", F.col("campaigns").cast("long"), "rate", "spend_30d_eur",
        "weekly_cost_increase_eur", "weekly_conversions", "rows_without_rate")


def manager_rollup(accounts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per manager shard, sums of its accounts' rollups; shared accounts count in each."""
    members = accounts.select(F.col("source_suffix").alias("manager_id"),
                              F.col("customer_id").alias("account_id")).distinct()
    j = members.join(rollup, "account_id", "inner")
    return j.groupBy("manager_id").agg(
        F.count("*").alias("accounts"),
        F.sum("spend_30d_eur").alias("spend_30d_eur"),
        F.sum("weekly_cost_increase_eur").alias("weekly_cost_increase_eur"),
        F.sum("weekly_conversions").alias("weekly_conversions"),
        F.coalesce(F.sum("rows_without_rate"), F.lit(0)).cast("long").alias("rows_without_rate"),
    )


def currency_coverage(accounts: DataFrame, fx: DataFrame, cfg: Config) -> DataFrame:
    """Account currencies, how many accounts each covers, and their latest rate."""
    counts = accounts.groupBy("currency_code").agg(F.count("*").alias("accounts"))
    rates = fx.where(F.col("target_currency") == cfg.target_currency).select(
        F.col("base_currency").alias("currency_code"), F.col("date").alias("rate_date"), "rate")
    j = counts.join(rates, "currency_code", "left")
    return j.select("currency_code", "accounts", "rate_date", "rate",
                    (F.col("rate").isNotNull() & (F.col("rate") != 0)).alias("usable"))
