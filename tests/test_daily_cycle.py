"""The daily cycle runs its steps in order and refuses to run without inputs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from adpacer import schemas
from adpacer.config import Config
from adpacer.plans.daily_cycle import InputsNotReady, run_daily_cycle
from adpacer.plans.fx_refresh import refresh_newest
from adpacer.plans.pipeline import DailyTables
from adpacer.plans.report import recommendation_report
from adpacer.sources.tables import Tables
from adpacer.sources.versioned import VersionedTable
from helpers import data_root
from frames import assert_same_rows, spark_frame

CFG = Config(as_of=dt.date(2026, 7, 1))


def test_cycle_report_uses_the_refreshed_rates(spark, scratch):
    root = data_root("sf0.001")
    got = run_daily_cycle(spark, root, os.path.join(scratch, "cycle"), CFG)
    raw = Tables(spark, root)
    store = VersionedTable(spark, os.path.join(scratch, "rates"), schemas.FX_RATES)
    rates = refresh_newest(store, raw.optional("fx_rates"), raw["fx_batches"], CFG)
    expected = recommendation_report(DailyTables(Tables(spark, root, {"fx_rates": rates}), CFG))
    assert len(got.columns) == 104
    assert_same_rows(spark_frame(got), spark_frame(expected), "daily_cycle")


def test_cycle_stops_when_recommendations_are_missing(spark, scratch):
    root = os.path.join(scratch, "inputs")
    os.makedirs(root)
    for name in schemas.TABLES:
        if name != "recommendations":
            src = os.path.join(data_root("sf0.001"), f"{name}.parquet")
            if os.path.exists(src):
                shutil.copy(src, os.path.join(root, f"{name}.parquet"))
    with pytest.raises(InputsNotReady):
        run_daily_cycle(spark, root, os.path.join(scratch, "cycle"), CFG)
