"""The daily report over time: which recommendations each run day's report held.

A recommendation is current for its campaign and type from its load day until
a newer load replaces it or it grows too old.  All run days come from these
intervals in one pass; no run is repeated.  The history is stored by run day,
so a further day is added, and a day run again is replaced, without touching
the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpacer.config import Config
from adpacer.functions.columns import segment
from adpacer.operators import recommendations as rec
from adpacer.operators.latest import latest_per_key
from adpacer.plans.measures import weekly_uplift
from adpacer.plans.restate import read_partitioned

HISTORY_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("recommendation_id", T.StringType()),
    T.StructField("recommendation_type", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("recommendation_date", T.DateType()),
    T.StructField("first_seen", T.DateType()),
    T.StructField("days_open", T.IntegerType()),
    T.StructField("weekly_cost_increase", T.DoubleType()),
    T.StructField("new_weekly_conversions", T.DoubleType()),
    T.StructField("weekly_value_increase", T.DoubleType()),
])


def reported_days(recs: DataFrame, campaigns: DataFrame, first: dt.date, last: dt.date, cfg: Config,
                  *budgets: str) -> DataFrame:
    """One row per run day from ``first`` to ``last`` and recommendation in that day's report.

    ``budgets`` adds columns of ``recommended_budgets`` (``current_budget``, ``new_budget``).

    A run day sees only what was loaded by then, so later loads never change
    its rows.  ``days_open`` runs from the first load of the recommendation to
    the load that the report shows.
    """
    oldest = first - dt.timedelta(days=cfg.recommendation_max_age)
    loads = (recs.where(F.col("load_date").between(F.lit(oldest), F.lit(last)))
             .where(F.col("recommendation_type").isin(*cfg.report_types))
             .withColumn("recommendation_id", F.col(rec.REC_ID))
             .withColumn("campaign_segment", segment("recommendation_campaign", 3)).where("campaign_segment is not null"))
    group = ["campaign_segment", "recommendation_type"]
    loads = latest_per_key(loads, [*group, "load_date"], [F.col("recommendation_id").asc(), F.col("source_suffix").asc()])
    next_load = F.lead("load_date").over(Window.partitionBy(*group).orderBy("load_date"))
    loads = loads.withColumn("until", F.least(F.date_sub(next_load, 1), F.date_add("load_date", cfg.recommendation_max_age),
                                              F.lit(last)))
    uplift = ["weekly_cost_increase", "new_weekly_conversions", "weekly_value_increase"]
    loads = weekly_uplift(loads.select("*", *rec.impact_columns(), *rec.budget_columns()), *group, "load_date", "until", *budgets)
    known = (campaigns.where("campaign_id is not null").groupBy("campaign_id").agg(F.min("load_date").alias("known_since"))
             .withColumn("campaign_segment", F.col("campaign_id").cast("string")))
    matched = (loads.join(known, "campaign_segment")
               .withColumn("since", F.greatest("load_date", "known_since", F.lit(first))).where("since <= until"))
    days = matched.withColumn("run_date", F.explode(F.sequence("since", "until")))
    once = latest_per_key(days, ["run_date", "recommendation_id"], [
        F.col("load_date").desc(), F.col("recommendation_type").asc(), F.col("campaign_id").asc()])
    seen = (recs.where(F.col("load_date") <= F.lit(last)).groupBy(F.col(rec.REC_ID).alias("recommendation_id"))
            .agg(F.min("load_date").alias("first_seen")))
    return once.join(seen, "recommendation_id").select(
        "run_date", "recommendation_id", "recommendation_type", "campaign_id", F.col("load_date").alias("recommendation_date"),
        "first_seen", F.datediff("load_date", "first_seen").alias("days_open"), *uplift, *budgets)


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    return read_partitioned(spark, path, HISTORY_SCHEMA)


def replace_run_day(recs: DataFrame, campaigns: DataFrame, path: str, day: dt.date, cfg: Config) -> None:
    """Write the rows of one run day to the history at ``path``; other days stay as they are."""
    rows = reported_days(recs, campaigns, day, day, cfg).drop("run_date")
    rows.write.mode("overwrite").parquet(f"{path}/run_date={day.isoformat()}")


def rebuild_history(recs: DataFrame, campaigns: DataFrame, path: str, cfg: Config) -> DataFrame:
    """Write every run day from the first load to ``cfg.as_of`` and return the history."""
    spark = recs.sparkSession
    first = recs.agg(F.min("load_date")).first()[0]
    if first is None or first > cfg.as_of:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    rows = reported_days(recs, campaigns, first, cfg.as_of, cfg)
    (rows.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(path))
    return read_history(spark, path)
