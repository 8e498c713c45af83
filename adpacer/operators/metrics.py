"""Rolling campaign statistics and auction metrics over the fact tables.

All windows are measured back from the run day.  The trailing windows have
no upper bound, so rows dated on or after the run day count; the custom
range is closed on both ends.  Sums treat rows outside a window as 0 and
skip NULL values, so a sum is NULL only when every counted row is NULL.
Each fact table is aggregated once, with every window as a conditional
aggregate in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpacer.config import Config
from adpacer.functions.columns import first_nonzero, micros, nonzero
from adpacer.operators.joins import bounded_broadcast
from adpacer.operators.latest import latest_per_key


def days_back(cfg: Config, n: int) -> Column:
    return F.date_sub(F.lit(cfg.as_of), n)


def in_trailing(d: Column, cfg: Config, n: int) -> Column:
    """Dated on or after ``as_of - n`` (no upper bound)."""
    return d >= days_back(cfg, n)


def in_custom(d: Column, cfg: Config) -> Column:
    """Inside the custom range, both ends included."""
    return d.between(days_back(cfg, cfg.custom_start), days_back(cfg, cfg.custom_end))


def in_horizon(d: Column, cfg: Config) -> Column:
    return d >= days_back(cfg, cfg.horizon)


def windowed_sum(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; other rows add 0."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def windowed_mean(cond: Column, value: Column) -> Column:
    """Mean of the non-NULL ``value`` over rows meeting ``cond``."""
    return F.avg(F.when(cond, value))


def last_reporting_dates(counted_stats: DataFrame, cfg: Config) -> DataFrame:
    """Each account's latest reported day before the run day, however old."""
    return (counted_stats.where(F.col("segments_date") < F.lit(cfg.as_of))
            .groupBy("customer_id").agg(F.max("segments_date").alias("last_date")))


def rolling_metrics(counted_stats: DataFrame, last_dates: DataFrame, cfg: Config) -> DataFrame:
    """Cost, conversions, value and impressions per account and campaign.

    ``last_dates`` (one row per account) is joined to the facts before the
    single aggregation; when its size is within the configured bound it is
    broadcast, so the facts are shuffled only once, already combined
    map-side per campaign.  Cost is summed in integer micros and converted
    once, which keeps sums exact whatever the partitioning.
    """
    d = F.col("segments_date")
    facts = counted_stats.where(in_horizon(d, cfg))
    last = bounded_broadcast(last_dates.select("customer_id", "last_date"), cfg.broadcast_row_limit)
    facts = facts.join(last, "customer_id", "left")
    cost = F.col("metrics_cost_micros")
    conv, value, impr = F.col("metrics_conversions"), F.col("metrics_conversions_value"), F.col("metrics_impressions")
    in7, in30, custom = in_trailing(d, cfg, cfg.short_window), in_trailing(d, cfg, cfg.long_window), in_custom(d, cfg)
    agg = facts.groupBy("customer_id", "campaign_id").agg(
        micros(windowed_sum(d == F.col("last_date"), cost)).alias("yesterday_cost"),
        micros(windowed_sum(in7, cost)).alias("cost_7d"),
        micros(windowed_sum(in30, cost)).alias("cost_30d"),
        windowed_sum(in30, conv).cast("double").alias("conversions_30d"),
        windowed_sum(in30, value).cast("double").alias("value_30d"),
        windowed_sum(in30, impr).cast("long").alias("impressions_30d"),
        micros(windowed_sum(custom, cost)).alias("custom_cost"),
        windowed_sum(custom, conv).cast("double").alias("custom_conversions"),
        windowed_sum(custom, value).cast("double").alias("custom_value"),
        windowed_sum(custom, impr).cast("long").alias("custom_impressions"),
    )
    return agg


def campaign_targets_per_row(metrics: DataFrame) -> DataFrame:
    """Target CPA and ROAS of each metrics row; zero means unset."""
    return metrics.select(
        "campaign_id", "segments_date",
        (first_nonzero("campaign_target_cpa_target_cpa_micros",
                       "campaign_maximize_conversions_target_cpa_micros") / 1e6).alias("target_cpa"),
        first_nonzero("campaign_target_roas_target_roas",
                      "campaign_maximize_conversion_value_target_roas").alias("target_roas"),
    )


def latest_campaign_targets(counted_metrics: DataFrame) -> DataFrame:
    """Targets from each campaign's latest day that sets any, no date limit."""
    rows = campaign_targets_per_row(counted_metrics).where(
        F.col("target_cpa").isNotNull() | F.col("target_roas").isNotNull())
    latest = latest_per_key(rows, ["campaign_id"], [
        F.col("segments_date").desc(), F.col("target_cpa").desc_nulls_last(), F.col("target_roas").desc_nulls_last()])
    return latest.select("campaign_id", F.col("segments_date").alias("target_date"), "target_cpa", "target_roas")


def target_changes(counted_metrics: DataFrame, cfg: Config) -> DataFrame:
    """How often a campaign's own targets changed in the long window, and when last.

    A day changes a target if it sets another value than the latest earlier
    day that set one, however long ago.  Days without the target are skipped:
    setting it for the first time, unsetting it or restoring it is no change.
    Campaigns without a row in the window are absent.
    """
    newest = latest_per_key(counted_metrics, ["campaign_id", "segments_date"], [
        F.col("load_date").desc(), F.col("source_suffix").asc()])
    earlier = Window.partitionBy("campaign_id").orderBy("segments_date").rowsBetween(Window.unboundedPreceding, -1)
    changed = [F.coalesce(F.col(c) != F.last(c, ignorenulls=True).over(earlier), F.lit(False))
               for c in ("target_cpa", "target_roas")]
    days = campaign_targets_per_row(newest).select("campaign_id", "segments_date", (changed[0] | changed[1]).alias("changed"))
    recent = days.where(in_trailing(F.col("segments_date"), cfg, cfg.long_window))
    return recent.groupBy("campaign_id").agg(
        F.count_if("changed").alias("target_changes_30d"),
        F.max(F.when(F.col("changed"), F.col("segments_date"))).alias("last_change_date"))


def auction_metrics(counted_metrics: DataFrame, targets: DataFrame, cfg: Config) -> DataFrame:
    """Lost impression shares, video views and observed targets per campaign.

    Means are plain means of the non-NULL values (zero shares count, zero
    targets do not).  ``targets`` is ``latest_campaign_targets``; it is
    joined after the aggregation, one row per campaign on each side.
    """
    d = F.col("segments_date")
    rows = counted_metrics.where(in_horizon(d, cfg))
    in30, custom = in_trailing(d, cfg, cfg.long_window), in_custom(d, cfg)
    rank, budget = F.col("metrics_search_rank_lost_impression_share"), F.col("metrics_search_budget_lost_impression_share")
    views = F.col("metrics_video_trueview_views")
    avg_cpa = nonzero("metrics_average_target_cpa_micros").cast("double") / 1e6
    avg_roas = nonzero("metrics_average_target_roas").cast("double")
    agg = rows.groupBy("campaign_id").agg(
        windowed_mean(in30, rank).alias("rank_lost_30d"),
        windowed_mean(in30, budget).alias("budget_lost_30d"),
        windowed_sum(in30, views).cast("long").alias("video_views_30d"),
        windowed_mean(in30, avg_cpa).alias("avg_target_cpa_30d"),
        windowed_mean(in30, avg_roas).alias("avg_target_roas_30d"),
        windowed_mean(custom, rank).alias("rank_lost_custom"),
        windowed_mean(custom, budget).alias("budget_lost_custom"),
        windowed_sum(custom, views).cast("long").alias("video_views_custom"),
        windowed_mean(custom, avg_cpa).alias("avg_target_cpa_custom"),
        windowed_mean(custom, avg_roas).alias("avg_target_roas_custom"),
    )
    return agg.join(targets.select("campaign_id", "target_cpa", "target_roas"), "campaign_id", "left")


def deduped_facts(stats: DataFrame, cfg: Config) -> DataFrame:
    """Statistics with each fact counted once across shards.

    An account reachable from two managers is delivered by both shards.
    For each account and day only its newest delivery across shards is used
    (ties go to the smallest shard suffix), and within it each fact key once.
    The choice is made on a small table of deliveries, then applied to the
    facts with a join, so no single task ever holds a whole account-day.
    """
    deliveries = stats.select("customer_id", "segments_date", "load_date", "source_suffix").distinct()
    chosen = latest_per_key(deliveries, ["customer_id", "segments_date"],
                            [F.col("load_date").desc(), F.col("source_suffix").asc()])
    chosen = bounded_broadcast(chosen, cfg.broadcast_row_limit)
    kept = stats.join(chosen, ["customer_id", "segments_date", "load_date", "source_suffix"], "left_semi")
    key = ["customer_id", "campaign_id", "segments_date", "segments_device", "segments_ad_network_type"]
    return kept.dropDuplicates(key)


def rolling_metrics_deduped(stats: DataFrame, cfg: Config) -> DataFrame:
    """30-day totals per campaign with each fact counted once (``deduped_facts``)."""
    once = deduped_facts(stats.where(in_trailing(F.col("segments_date"), cfg, cfg.long_window)), cfg)
    return once.groupBy("customer_id", "campaign_id").agg(
        micros(F.sum("metrics_cost_micros")).alias("cost_30d"),
        F.sum("metrics_conversions").alias("conversions_30d"),
        F.sum("metrics_conversions_value").alias("value_30d"),
        F.sum("metrics_impressions").cast("long").alias("impressions_30d"),
    )


def shard_overlap_audit(accounts: DataFrame, counted_stats: DataFrame) -> DataFrame:
    """Accounts delivered by two or more shards, with their counted fact rows."""
    shards = (accounts.select("customer_id", "source_suffix").distinct()
              .groupBy("customer_id")
              .agg(F.count("*").alias("shard_count"), F.sort_array(F.collect_list("source_suffix")).alias("shards"))
              .where(F.col("shard_count") >= 2))
    facts = counted_stats.groupBy("customer_id").agg(F.count("*").alias("fact_rows"))
    return shards.join(facts, "customer_id", "left").select(
        "customer_id", "shard_count", "shards", F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"))
