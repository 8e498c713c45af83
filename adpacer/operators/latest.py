"""Top-1 per key: the current state of entities delivered as daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    Spark plans this as a per-partition group limit before the shuffle and a
    final one after it, so each key sends at most one row per input
    partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_snapshot(df: DataFrame, keys: Sequence[str], *tie_break: Column) -> DataFrame:
    """The row of each key from its newest ``load_date``.

    Rows of one entity on one day agree across shards except for the shard
    suffix, so the suffix (then any extra columns given) only makes the
    choice repeatable.
    """
    order = [F.col("load_date").desc(), F.col("source_suffix").asc_nulls_last(), *tie_break]
    return latest_per_key(df, keys, order)
