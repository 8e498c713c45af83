"""Amounts in other currencies: at each day's own rate, or in several reporting currencies side by side."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpacer import schemas
from adpacer.config import Config
from adpacer.functions.columns import micros, ratio
from adpacer.operators.dimensions import latest_fx_rates
from adpacer.operators.joins import bounded_broadcast
from adpacer.operators.latest import latest_per_key
from adpacer.operators.metrics import deduped_facts
from adpacer.plans.fx_refresh import apply_fetches
from adpacer.sources.versioned import VersionedTable

#: Retention that no rate outlives.
KEEP_ALL_DAYS = 365_000


def full_rate_history(seed: DataFrame | None, batches: DataFrame, location: str, cfg: Config) -> DataFrame:
    """The rate table after all fetches, without its retention window, written below ``location``."""
    store = VersionedTable(batches.sparkSession, location, schemas.FX_RATES)
    return apply_fetches(store, seed, batches, replace(cfg, fx_keep_days=KEEP_ALL_DAYS))


def rates_by_day(rates: DataFrame, last_day, cfg: Config) -> DataFrame:
    """The rate in force for each currency on every calendar day up to ``last_day``.

    A day without a rate of its own takes the newest earlier one; days before
    a currency's first rate have none.
    """
    known = rates.where((F.col("target_currency") == cfg.target_currency) & (F.col("date") <= F.lit(last_day)))
    once = latest_per_key(known, ["base_currency", "date"], [F.col("rate").desc()])
    following = F.lead("date").over(Window.partitionBy("base_currency").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day))
    return once.withColumn("until", until).select(
        F.col("base_currency").alias("currency_code"), F.col("date").alias("rate_date"), "rate",
        F.explode(F.sequence("date", "until")).alias("segments_date"))


def spend_at_daily_rates(stats: DataFrame, accounts: DataFrame, rates: DataFrame, cfg: Config) -> DataFrame:
    """Each account's daily spend in the reporting currency at that day's rate.

    Every fact counts once across shards.  ``accounts`` is ``latest_accounts``;
    ``rates`` is a rate table with its whole history.
    """
    last_day = stats.agg(F.max("segments_date")).first()[0] or cfg.as_of
    spend = deduped_facts(stats, cfg).groupBy("customer_id", "segments_date").agg(
        micros(F.sum("metrics_cost_micros")).alias("cost"))
    j = (spend.join(accounts.select("customer_id", "currency_code"), "customer_id", "left")
         .join(bounded_broadcast(rates_by_day(rates, last_day, cfg), cfg.broadcast_row_limit),
               ["currency_code", "segments_date"], "left"))
    return j.select("customer_id", "segments_date", "currency_code", "cost", "rate_date", "rate",
                    ratio("cost", "rate").alias(f"cost_{cfg.target_currency.lower()}"))


def reporting_currency_totals(rolling: DataFrame, accounts: DataFrame, batches: DataFrame, currencies: Sequence[str],
                              location: str, cfg: Config) -> DataFrame:
    """Account spend and conversion value over the custom range in each reporting currency.

    Each currency keeps a rate table of its own below ``location``, filled only
    by the fetches made for it, so no rate reaches another currency's amounts.
    ``rolling`` is ``rolling_metrics`` for the wanted range.
    """
    spark = batches.sparkSession
    rates = spark.createDataFrame([], "reporting_currency string, currency_code string, rate_date date, rate double")
    for currency in currencies:
        store = VersionedTable(spark, f"{location}/{currency}", schemas.FX_RATES)
        table = apply_fetches(store, None, batches.where(F.col("base_currency") == currency),
                              replace(cfg, target_currency=currency))
        rates = rates.union(latest_fx_rates(table).select(
            F.lit(currency), "base_currency", "date", "rate"))
    totals = rolling.groupBy("customer_id").agg(F.sum("custom_cost").alias("cost"), F.sum("custom_value").alias("value"))
    offered = accounts.join(totals, "customer_id", "left").withColumn(
        "reporting_currency", F.explode(F.array(*map(F.lit, currencies))))
    j = offered.join(bounded_broadcast(rates, cfg.broadcast_row_limit), ["reporting_currency", "currency_code"], "left")
    return j.select("reporting_currency", "customer_id", "currency_code", "rate_date", "rate",
                    ratio("cost", "rate").alias("spend"), ratio("value", "rate").alias("conversion_value"))
