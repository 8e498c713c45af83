"""Daily runs on tables that persist: each continues from the last, and repeating one changes nothing."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from adpacer import jobs
from adpacer.config import Config
from adpacer.plans.catch_up import DailyRuns, catch_up
from adpacer.plans.history import HISTORY_SCHEMA, read_history, rebuild_history, replace_run_day
from adpacer.sources.sinks import replace_table
from adpacer.sources.tables import Tables
from adpacer.sources.versioned import VersionedTable
from frames import assert_same_rows, spark_frame
from helpers import data_root

CFG = Config(as_of=dt.date(2026, 7, 1))

RUNS = """
WITH counted AS (
  SELECT d.run_date, count(*) AS fact_rows FROM days d JOIN campaign_stats s ON s.load_date <= d.run_date
  WHERE s.load_date = (SELECT max(load_date) FROM campaign_stats m WHERE m.load_date <= d.run_date
                       AND m.source_suffix = s.source_suffix AND m.segments_date = s.segments_date)
  GROUP BY d.run_date
), restated AS (
  SELECT load_date AS run_date, count(DISTINCT (source_suffix, segments_date)) AS n FROM campaign_stats GROUP BY load_date
), held AS (
  SELECT d.run_date, h.recommendation_id, bool_or(h.run_date = d.run_date) AS today, bool_or(h.run_date < d.run_date) AS before
  FROM days d JOIN history h ON h.run_date IN (d.run_date, d.run_date - 1) GROUP BY ALL
)
SELECT run_date, fact_rows, coalesce(n, 0) AS restated_days, count_if(today) AS report_rows,
       count_if(today AND NOT before) AS new_recommendations, count_if(before AND NOT today) AS dropped_recommendations
FROM counted LEFT JOIN restated USING (run_date) JOIN held USING (run_date) GROUP BY ALL
"""


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    return str(tmp_path_factory.mktemp("runs"))


@pytest.fixture(scope="module")
def log(spark, location):
    return catch_up(Tables(spark, data_root("sf0.001")), location, dt.date(2026, 6, 28), CFG).toPandas()


def test_files_of_the_facts_do_not_grow_with_the_shards(spark, scratch):
    load = dt.date(2026, 6, 30)
    stats = spark.range(200).select(
        F.lit(1).cast("long").alias("customer_id"), F.col("id").alias("campaign_id"),
        F.date_sub(F.lit(load), (F.col("id") % 2 + 1).cast("int")).alias("segments_date"), F.lit("PC").alias("segments_device"),
        F.lit("SEARCH").alias("segments_ad_network_type"), F.col("id").alias("metrics_cost_micros"),
        F.lit(1.0).alias("metrics_conversions"), F.lit(2.0).alias("metrics_conversions_value"),
        F.col("id").alias("metrics_impressions"), F.col("id").cast("string").alias("source_suffix"), F.lit(load).alias("load_date"))
    inputs = Tables(spark, data_root("sf0.001"), {"campaign_stats": stats})
    log = catch_up(inputs, scratch, load, replace(CFG, as_of=load)).first()
    assert (log.fact_rows, log.restated_days) == (200, 200)
    files = [f for at, _, names in os.walk(scratch) if "campaign_stats" in at for f in names if f.endswith(".parquet")]
    assert len(files) < 20


def test_runs_end_with_the_streamed_rates(spark, location, log):
    want = spark_frame(jobs.fx_stream_refresh(spark, data_root("sf0.001")))
    assert_same_rows(spark_frame(DailyRuns(Tables(spark, data_root("sf0.001")), location, CFG).rates.read()), want, "rates")
    assert log.set_index("run_date")["rate_rows"][CFG.as_of] == len(want)


def test_repeated_runs_change_nothing(spark, location, log):
    runs = DailyRuns(Tables(spark, data_root("sf0.001")), location, CFG)
    version = runs.rates.head()
    again = catch_up(runs.inputs, location, dt.date(2026, 6, 30), CFG).toPandas()
    assert runs.rates.head() == version
    assert_same_rows(again, log, "log")


def test_a_run_day_is_added_and_replaced_alone(spark, scratch):
    t = Tables(spark, data_root("sf0.001"))
    path = os.path.join(scratch, "history")
    whole = spark_frame(rebuild_history(t["recommendations"], t["campaigns"], path, CFG))
    day = dt.date(2026, 6, 20)
    replace_run_day(t["recommendations"].limit(0), t["campaigns"], path, day, CFG)
    assert_same_rows(spark_frame(read_history(spark, path)), whole[whole["run_date"] != day], "one day emptied")
    replace_run_day(t["recommendations"], t["campaigns"], path, day, CFG)
    assert_same_rows(spark_frame(read_history(spark, path)), whole, "one day replaced")
    assert rebuild_history(t["recommendations"].limit(0), t["campaigns"], path, CFG).schema == HISTORY_SCHEMA


def test_a_failed_write_leaves_the_old_report(spark, scratch):
    path = os.path.join(scratch, "report")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id")), path)
    assert VersionedTable(spark, path, spark.range(1).schema).read().count() == 3
    assert replace_table(spark.range(7), path).count() == 7
