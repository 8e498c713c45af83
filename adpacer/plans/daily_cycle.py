"""The daily run, in dependency order.

1. Apply the newest rate fetch to the rate table.
2. Land the new loads of the two fact families; of each shard and day, the
   latest delivery counts.
3. Check that recommendations and rates are ready.
4. Build the recommendation report from the refreshed and restated inputs
   and write it as the reporting table.

Each step reads what the previous one wrote, so the report never sees a
half-applied rate fetch or a partly restated day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpacer import schemas
from adpacer.config import Config
from adpacer.plans.fx_refresh import refresh_newest
from adpacer.plans.pipeline import DailyTables
from adpacer.plans.readiness import source_readiness
from adpacer.plans.report import recommendation_report
from adpacer.plans.restate import restate_new_loads
from adpacer.sources import sinks
from adpacer.sources.tables import Tables
from adpacer.sources.versioned import VersionedTable


class InputsNotReady(RuntimeError):
    pass


def run_daily_cycle(spark: SparkSession, root: str, work: str, cfg: Config) -> DataFrame:
    """Run the daily cycle over the inputs below ``root`` on the tables kept below ``work``.

    A run continues from the tables that the last one left there.  The rate
    table and the report are replaced whole, so they stay readable when a run
    fails; of the facts, only the days loaded since are written.
    """
    raw = Tables(spark, root)
    store = VersionedTable(spark, f"{work}/fx_rates", schemas.FX_RATES)
    batches = raw.optional("fx_batches")
    if batches is not None:
        rates = refresh_newest(store, raw.optional("fx_rates"), batches, cfg)
    else:
        rates = raw.or_empty("fx_rates")

    restated = {}
    for family in ("campaign_stats", "campaign_metrics"):
        restated[family] = restate_new_loads(spark, raw[family], f"{work}/{family}", cfg.broadcast_row_limit)

    ready = source_readiness(spark, {"recommendations": raw.optional("recommendations"), "fx_rates": rates})
    if not ready.where(F.col("source") == "all").first()["ready"]:
        raise InputsNotReady("recommendations or exchange rates are missing")

    inputs = Tables(spark, root, overrides={"fx_rates": rates, **restated})
    report = recommendation_report(DailyTables(inputs, cfg))
    return sinks.replace_table(report, f"{work}/report")
