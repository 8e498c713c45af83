"""Making up missed daily runs, in order, on tables that persist between runs.

Each run applies what landed on its day: rate fetches to the rate table,
restated shard-days to the fact table, and a new report.  Every step can be
repeated: a fetch already applied is skipped, a load day's facts are written
with the same rows, and a run day's report replaces itself.  So a run that
failed halfway is simply run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpacer import schemas
from adpacer.config import Config
from adpacer.operators.fx import utc_day
from adpacer.operators.restatement import DELIVERY_KEY
from adpacer.plans.fx_refresh import apply_fetches
from adpacer.plans.history import read_history, replace_run_day
from adpacer.plans.restate import read_effective, read_partitioned, write_loads
from adpacer.sources.sinks import replace_table
from adpacer.sources.tables import Tables
from adpacer.sources.versioned import VersionedTable

LOG_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("rate_rows", T.LongType()),
    T.StructField("newest_rate_date", T.DateType()),
    T.StructField("fact_rows", T.LongType()),
    T.StructField("restated_days", T.LongType()),
    T.StructField("report_rows", T.LongType()),
    T.StructField("new_recommendations", T.LongType()),
    T.StructField("dropped_recommendations", T.LongType()),
])


class DailyRuns:
    """The tables below ``location`` and the runs that keep them up to date with ``inputs``."""

    def __init__(self, inputs: Tables, location: str, cfg: Config):
        self.inputs, self.location, self.cfg = inputs, location, cfg
        self.spark = inputs.spark
        self.rates = VersionedTable(self.spark, f"{location}/fx_rates", schemas.FX_RATES)
        self.deliveries = f"{location}/campaign_stats_loads"
        self.history = f"{location}/report_history"

    def run(self, first: dt.date | None, day: dt.date) -> None:
        """Apply what landed from ``first`` (None: ever) to ``day`` and write the report of ``day``."""
        landed = lambda column: F.lit(True) if first is None else column >= F.lit(first)
        fetched = utc_day("fetched_at", self.spark.conf.get("spark.sql.session.timeZone"))
        batches = self.inputs["fx_batches"].where((fetched <= F.lit(day)) & landed(fetched))
        apply_fetches(self.rates, self.inputs.optional("fx_rates"), batches, self.cfg)

        loaded = F.col("load_date")
        stats = self.inputs["campaign_stats"].where((loaded <= F.lit(day)) & landed(loaded))
        write_loads(stats, self.deliveries)

        replace_run_day(self.inputs["recommendations"], self.inputs["campaigns"], self.history, day,
                        replace(self.cfg, as_of=day))
        report = read_history(self.spark, self.history).where(F.col("run_date") == F.lit(day))
        replace_table(report, f"{self.location}/report")

    def facts(self) -> DataFrame | None:
        """The restated statistics: the rows of each shard and day's latest delivery."""
        return read_effective(self.spark, self.deliveries, schemas.TABLES["campaign_stats"],
                              self.cfg.broadcast_row_limit)

    def state(self, day: dt.date) -> DataFrame:
        """One row that describes the tables after the run of ``day``."""
        rates = self.rates.read().agg(F.count("*"), F.max("date")).first()
        facts = self.facts().count()
        restated = (self.inputs["campaign_stats"].where(F.col("load_date") == F.lit(day))
                    .select(*DELIVERY_KEY).distinct().count())
        today, before = F.col("run_date") == F.lit(day), F.col("run_date") == F.lit(day - dt.timedelta(days=1))
        held = (read_history(self.spark, self.history).where(today | before).groupBy("recommendation_id")
                .agg(F.max(today).alias("today"), F.max(before).alias("before")))
        report = held.agg(F.count_if("today"), F.count_if(F.expr("today and not before")),
                          F.count_if(F.expr("before and not today"))).first()
        return self.spark.createDataFrame([(day, *rates, facts, restated, *report)], LOG_SCHEMA)


def catch_up(inputs: Tables, location: str, first: dt.date, cfg: Config) -> DataFrame:
    """Run every day from ``first`` to ``cfg.as_of`` on the tables below ``location`` and return the log of runs.

    New tables start with everything that landed before ``first``.  The log
    has one row per run day: the size of the rate table and its newest day,
    the restated facts and the shard-days written, and how the report differs
    from that of the day before.  Only the newest day's row is replaced when
    days are run again, because the tables no longer show earlier states.
    """
    runs = DailyRuns(inputs, location, cfg)
    log = f"{location}/runs"
    stored = read_partitioned(inputs.spark, runs.deliveries, schemas.TABLES["campaign_stats"])
    if runs.rates.head() is None or stored is None or read_history(inputs.spark, runs.history) is None:
        runs.run(None, first - dt.timedelta(days=1))
    logged = read_partitioned(inputs.spark, log, LOG_SCHEMA)
    newest = None if logged is None else logged.agg(F.max("run_date")).first()[0]
    day = first
    while day <= cfg.as_of:
        runs.run(day, day)
        if newest is None or day >= newest:
            runs.state(day).drop("run_date").write.mode("overwrite").parquet(f"{log}/run_date={day.isoformat()}")
        day += dt.timedelta(days=1)
    return read_partitioned(inputs.spark, log, LOG_SCHEMA)
