"""Unused budget and how to share it out.

A budget counts once, however many campaigns draw on it, and against the
spend of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpacer.config import Config
from adpacer.functions.columns import ratio
from adpacer.operators.latest import latest_per_key


def budget_headroom(budgets: DataFrame, campaigns: DataFrame, spend: DataFrame, cfg: Config) -> DataFrame:
    """(account_id, budget_id, budget_30d, spend_30d) of every budget that a current campaign draws on.

    ``spend`` is ``rolling_metrics_deduped``.  Budgets without a daily amount
    are left out.
    """
    drawn = (campaigns.where("budget_id is not null").select("customer_id", "campaign_id", "budget_id")
             .join(spend.select("customer_id", "campaign_id", "cost_30d"), ["customer_id", "campaign_id"], "left")
             .groupBy("customer_id", "budget_id").agg(F.coalesce(F.sum("cost_30d"), F.lit(0.0)).alias("spend_30d")))
    amounts = budgets.where("daily_amount is not null").select("customer_id", "budget_id", "daily_amount")
    return amounts.join(drawn, ["customer_id", "budget_id"]).select(
        F.col("customer_id").alias("account_id"), "budget_id", (F.col("daily_amount") * cfg.long_window).alias("budget_30d"),
        "spend_30d")


def headroom_by_manager(headroom: DataFrame, accounts: DataFrame, rates: DataFrame, shards: DataFrame) -> DataFrame:
    """Per manager shard, its accounts' budgets, spend and headroom in the reporting currency.

    ``accounts`` is ``latest_accounts``, ``rates`` holds one rate per currency
    and ``shards`` is the accounts table, which lists an account under each of
    its managers.  Budgets without a usable rate are counted but add nothing.
    """
    rated = (headroom.join(accounts.select(F.col("customer_id").alias("account_id"), "currency_code"), "account_id", "left")
             .join(rates, "currency_code", "left"))
    per_account = rated.groupBy("account_id").agg(
        F.count("*").alias("n"), F.count_if(F.coalesce(F.col("rate"), F.lit(0.0)) == 0).alias("unrated"),
        F.sum(ratio("budget_30d", "rate")).alias("budget"), F.sum(ratio("spend_30d", "rate")).alias("spend"))
    members = shards.select(F.col("source_suffix").alias("manager_id"), F.col("customer_id").alias("account_id")).distinct()
    return members.join(per_account, "account_id").groupBy("manager_id").agg(
        F.sum("n").alias("budgets"), F.sum("unrated").alias("budgets_without_rate"), F.sum("budget").alias("budget_30d_eur"),
        F.sum("spend").alias("spend_30d_eur"), (F.sum("budget") - F.sum("spend")).alias("headroom_30d_eur"))


def reallocation_plan(limited: DataFrame, campaigns: DataFrame, headroom: DataFrame, cfg: Config) -> DataFrame:
    """Each account's unused 30-day budget, granted to its budget-limited campaigns by return.

    ``limited`` is ``budget_limited_campaigns``.  A need is the 30-day cost of
    raising a campaign's budget as recommended; its return is the conversions
    that brings per unit.  A shared budget is raised once, for its best
    return.  The pool is what the account's other budgets leave unspent.
    Needs are served in order until the pool is empty, each with what all
    earlier ones left, so nothing is promised twice.
    """
    need = (limited.where("new_budget > current_budget and conversion_uplift > 0")
            .withColumn("need_30d", (F.col("new_budget") - F.col("current_budget")) * cfg.long_window)
            .withColumn("return", F.col("conversion_uplift") / F.col("need_30d"))
            .join(campaigns.where("budget_id is not null").select(F.col("customer_id").alias("account_id"), "campaign_id", "budget_id"),
                  ["account_id", "campaign_id"]))
    order = [F.col("return").desc(), F.col("campaign_id").asc()]
    needs = latest_per_key(need, ["account_id", "budget_id"], order)
    unused = F.greatest(F.col("budget_30d") - F.col("spend_30d"), F.lit(0.0))
    pools = (headroom.join(needs.select("account_id", "budget_id"), ["account_id", "budget_id"], "left_anti")
             .groupBy("account_id").agg(F.sum(unused).alias("pool_30d")))
    served = Window.partitionBy("account_id").orderBy(*order)
    before = F.coalesce(F.sum("need_30d").over(served.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return needs.join(pools, "account_id", "left").select(
        "account_id", "budget_id", "campaign_id", F.row_number().over(served).cast("long").alias("place"), "need_30d",
        F.coalesce("pool_30d", F.lit(0.0)).alias("pool_30d"), before.alias("before")).withColumn(
        "granted_30d", F.least("need_30d", F.greatest(F.col("pool_30d") - F.col("before"), F.lit(0.0)))).drop("before")
