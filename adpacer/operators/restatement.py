"""Restated daily facts: only the latest delivery of each shard and day counts.

All fact rows of one ``(source_suffix, segments_date)`` form one delivery.
A day may be delivered again later with revised values; the delivery with
the greatest ``load_date`` replaces the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.operators.joins import bounded_broadcast

DELIVERY_KEY = ["source_suffix", "segments_date"]


def latest_deliveries(facts: DataFrame) -> DataFrame:
    """One row per shard and day with the load day of its latest delivery.

    A map-side combined aggregate: each input partition sends at most one
    row per shard and day, however skewed the shards are.
    """
    return facts.groupBy(*DELIVERY_KEY).agg(F.max("load_date").alias("load_date"))


def counted_facts(facts: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """The fact rows of each shard and day's latest delivery, repeats kept.

    The delivery table has one row per shard and day; when it is within the
    bound it is broadcast and the facts are filtered in place, without being
    shuffled.
    """
    deliveries = bounded_broadcast(latest_deliveries(facts), max_broadcast_rows)
    return facts.join(deliveries, [*DELIVERY_KEY, "load_date"], "left_semi")
