"""What changing a budget brought, and how that compares with the forecast that suggested it.

A change is found in the daily budget snapshots.  Each one names the days to
look at, seven before and up to seven after, so facts are joined on exact
days and only the account-days that some change needs are read further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpacer.config import BUDGET_TYPES, MOVE_TYPE, Config
from adpacer.functions.columns import micros
from adpacer.operators.joins import bounded_broadcast
from adpacer.operators.latest import latest_per_key
from adpacer.operators.metrics import deduped_facts
from adpacer.plans.history import reported_days

CHANGE_KEY = ["customer_id", "budget_id", "changed_on"]
SUMS = ["cost_before", "cost_after", "conversions_before", "conversions_after"]


def budget_changes(budgets: DataFrame, cfg: Config) -> DataFrame:
    """One row per day before the run day on which a budget's amount differs from its previous one.

    Days without an amount are skipped.  ``eve`` is the budget's previous day
    with an amount; ``after_days`` is how many days from the change on lie
    before the run day, a week at most.  Rows without a budget id are left out.
    """
    amounts = budgets.where(F.col("campaign_budget_amount_micros").isNotNull() & F.col("campaign_budget_id").isNotNull()
                            & (F.col("load_date") < F.lit(cfg.as_of)))
    daily = latest_per_key(amounts, ["customer_id", "campaign_budget_id", "load_date"], [
        F.col("source_suffix").asc_nulls_last(), F.col("campaign_budget_amount_micros").asc()])
    by_day = Window.partitionBy("customer_id", "campaign_budget_id").orderBy("load_date")
    amount = F.col("campaign_budget_amount_micros")
    compared = daily.select("customer_id", F.col("campaign_budget_id").alias("budget_id"),
                            F.col("load_date").alias("changed_on"), F.lag("load_date").over(by_day).alias("eve"),
                            F.lag(amount).over(by_day).alias("old"), amount.alias("new"))
    left = F.datediff(F.lit(cfg.as_of), "changed_on")
    return compared.where("old <> new").select(
        *CHANGE_KEY, "eve", micros("old").alias("old_amount"), micros("new").alias("new_amount"),
        F.least(F.lit(cfg.short_window), left).cast("int").alias("after_days"))


def campaign_effects(changes: DataFrame, campaigns: DataFrame, stats: DataFrame, cfg: Config) -> DataFrame:
    """Cost (in micros) and conversions before and after each change, per campaign now on the budget.

    ``changes`` is ``budget_changes`` and ``campaigns`` is ``latest_campaigns``.
    Campaigns without facts on the days in question have no row.
    """
    before = F.sequence(F.date_sub("eve", cfg.short_window), F.date_sub("eve", 1))
    after = F.sequence("changed_on", F.expr("date_add(changed_on, after_days - 1)"))
    days = changes.select(*CHANGE_KEY, F.explode(F.concat(before, after)).alias("segments_date"))
    wanted = bounded_broadcast(days.select("customer_id", "segments_date").distinct(), cfg.broadcast_row_limit)
    facts = deduped_facts(stats.join(wanted, ["customer_id", "segments_date"], "left_semi"), cfg)
    facts = facts.groupBy("customer_id", "campaign_id", "segments_date").agg(
        F.sum("metrics_cost_micros").alias("cost"), F.sum("metrics_conversions").alias("conversions"))
    spent = facts.join(campaigns.select("customer_id", "campaign_id", "budget_id"), ["customer_id", "campaign_id"])
    is_after = F.col("segments_date") >= F.col("changed_on")
    return (days.join(spent, ["customer_id", "budget_id", "segments_date"]).groupBy(*CHANGE_KEY, "campaign_id")
            .agg(*[F.sum(F.when(side, F.col(value))).alias(f"{value}_{name}")
                   for value in ("cost", "conversions") for name, side in (("before", ~is_after), ("after", is_after))]))


def _daily_means(cfg: Config) -> dict[str, Column]:
    """Each sum of ``campaign_effects`` as a mean per day of its window; missing sums are 0."""
    def mean(name: str) -> Column:
        total = F.coalesce(F.col(name), F.lit(0)).cast("double") / (1e6 if name.startswith("cost") else 1.0)
        return total / (F.col("after_days") if name.endswith("after") else cfg.short_window)
    return {name: mean(name) for name in SUMS}


def budget_change_effects(changes: DataFrame, effects: DataFrame, cfg: Config) -> DataFrame:
    """Daily spend and conversions of a budget's campaigns in the week before and after each change."""
    total = effects.groupBy(*CHANGE_KEY).agg(*[F.sum(c).alias(c) for c in SUMS])
    means = _daily_means(cfg)
    return changes.join(total, CHANGE_KEY, "left").select(
        *CHANGE_KEY, "old_amount", "new_amount", "after_days", *[means[c].alias(c) for c in SUMS])


def recommendation_outcomes(changes: DataFrame, effects: DataFrame, campaigns: DataFrame, recs: DataFrame,
                            all_campaigns: DataFrame, cfg: Config) -> DataFrame:
    """Forecast against actual weekly cost and conversions after each raise that a report had suggested.

    The suggestion is the campaign's newest budget recommendation in the
    report of the budget's last day at the old amount.  Raises that no report
    suggested are left out.  Forecasts are not scaled to the amount chosen.
    """
    raises = changes.where("new_amount > old_amount").join(
        campaigns.select("customer_id", "campaign_id", "budget_id"), ["customer_id", "budget_id"])
    first = recs.agg(F.min("load_date")).first()[0] or cfg.as_of
    reported = (reported_days(recs, all_campaigns, min(first, cfg.as_of), cfg.as_of, cfg, "new_budget")
                .where(F.col("recommendation_type").isin(*BUDGET_TYPES, MOVE_TYPE)).withColumnRenamed("run_date", "eve"))
    suggested = latest_per_key(raises.join(reported, ["campaign_id", "eve"]), ["customer_id", "campaign_id", "changed_on"], [
        F.col("recommendation_date").desc(), F.col("recommendation_type").asc(), F.col("recommendation_id").asc()])
    means = _daily_means(cfg)
    return suggested.join(effects, [*CHANGE_KEY, "campaign_id"], "left").select(
        "customer_id", "campaign_id", "changed_on", "old_amount", "new_amount", "recommendation_id", "recommendation_type",
        F.col("new_budget").alias("recommended_amount"), F.col("weekly_cost_increase").alias("forecast_cost"),
        (7 * (means["cost_after"] - means["cost_before"])).alias("actual_cost"),
        F.col("new_weekly_conversions").alias("forecast_conversions"),
        (7 * (means["conversions_after"] - means["conversions_before"])).alias("actual_conversions"))
