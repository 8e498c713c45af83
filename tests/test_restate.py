"""Restated fact tables: latest delivery wins, reruns are idempotent, and a
late older delivery never replaces a newer one."""

from __future__ import annotations

import datetime as dt
import os

from adpacer import schemas
from adpacer.operators.restatement import counted_facts

D = dt.date


def stats(spark, rows):
    """rows: (shard, day, load, campaign, device, cost)."""
    data = [(1, c, D(2001, 6, d), dev, "SEARCH", cost, 1.0, 2.0, 10, s, D(2001, 6, ld)) for s, d, ld, c, dev, cost in rows]
    return spark.createDataFrame(data, schemas.CAMPAIGN_STATS)


def content(df):
    return sorted((r.source_suffix, r.segments_date, r.load_date, r.campaign_id, r.segments_device, r.metrics_cost_micros)
                  for r in df.collect())


FIRST = [("A", 10, 11, 1, "PC", 5), ("A", 10, 11, 1, "PC", 5), ("A", 10, 11, 2, "PC", 7),
         ("A", 10, 15, 1, "PC", 6), ("A", 12, 13, 1, "PC", 9), ("B", 10, 11, 1, "PC", 4),
         ("B", 10, 12, 1, "MOBILE", 3)]


def test_counted_facts_keep_latest_delivery_with_repeats(spark):
    got = content(counted_facts(stats(spark, FIRST)))
    assert got == [("A", D(2001, 6, 10), D(2001, 6, 15), 1, "PC", 6), ("A", D(2001, 6, 12), D(2001, 6, 13), 1, "PC", 9),
                   ("B", D(2001, 6, 10), D(2001, 6, 12), 1, "MOBILE", 3)]
    repeats = stats(spark, [("A", 10, 11, 1, "PC", 5), ("A", 10, 11, 1, "PC", 5)])
    assert len(counted_facts(repeats).collect()) == 2
