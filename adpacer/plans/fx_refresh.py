"""Applying rate fetches to the rate table.

The rate table is a ``VersionedTable``: each applied fetch writes the
complete new state as a new version, so the old state is replaced
atomically, and the commit log records the fetch that produced it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpacer import schemas
from adpacer.config import Config
from adpacer.operators import fx
from adpacer.sources.versioned import VersionedTable


def fetch_source(quotes: DataFrame) -> DataFrame:
    """Merge source of the fetches in ``quotes`` (rows of ``fx_batches``)."""
    return fx.fx_merge_source(fx.fx_batch_quotes(fx.fx_quote_rows(quotes)))


def fetch_info(spark: SparkSession, batches: DataFrame,
               source: DataFrame | None = None) -> list[tuple[int, dt.date, str, int]]:
    """(batch id, UTC day fetched, requested currency, source rows) per fetch.

    One small row per fetch, in batch order; the fetch bodies stay on the
    executors.  ``source`` is ``fetch_source(batches)`` when already built.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    meta = batches.select("batch_id", fx.utc_day("fetched_at", tz).alias("as_of"), "base_currency")
    source = source if source is not None else fetch_source(batches)
    sizes = source.groupBy("batch_id").agg(F.count("*").alias("n"))
    rows = meta.join(sizes, "batch_id", "left").orderBy("batch_id").collect()
    return [(r["batch_id"], r["as_of"], r["base_currency"], r["n"] or 0) for r in rows]


def apply_fetches(store: VersionedTable, seed: DataFrame | None, batches: DataFrame, cfg: Config,
                  fold: int = 8) -> DataFrame:
    """Apply the fetches in ``batches`` to the table in batch order.

    A new table starts from ``seed`` (or empty, with the fixed schema).
    Fetches for another currency than the target, fetches without a valid
    quote, and fetches at or before the last applied one change nothing.
    When the fetch days do not decrease in batch order (the normal case),
    all fetches are applied in one pass with ``fx_merge_many``; otherwise
    they are merged one by one, writing a version every ``fold`` fetches to
    cut the plan's lineage.  The new state is written as one version.
    """
    spark = store.spark
    head = store.head()
    if head is None:
        version, applied = 0, None
        current = seed if seed is not None else spark.createDataFrame([], schemas.FX_RATES)
    else:
        version, applied = head
        current = store.read(version)
    source = fetch_source(batches).persist()
    info = [f for f in fetch_info(spark, batches, source) if applied is None or f[0] > applied]
    last_id = info[-1][0] if info else applied
    effective = [f for f in info if f[2] == cfg.target_currency and f[3] > 0]
    keep = dt.timedelta(days=cfg.fx_keep_days)
    cutoffs = [f[1] - keep for f in effective]
    if effective and all(a <= b for a, b in zip(cutoffs, cutoffs[1:])):
        meta = spark.createDataFrame(
            [(i + 1, f[0], cutoffs[i], cutoffs[i - 1] if i else None) for i, f in enumerate(effective)],
            fx.FETCH_SCHEMA)
        current = fx.fx_merge_many(current, source, meta, len(effective), cutoffs[0], cutoffs[-1],
                                   cfg.target_currency)
    else:
        pending = 0
        for batch_id, as_of, _, _ in effective:
            rows = source.where(F.col("batch_id") == batch_id).drop("batch_id")
            current = fx.fx_merge(current, rows, as_of, cfg.fx_keep_days)
            pending += 1
            if pending == fold:
                version = store.write(current, batch_id=batch_id, after=version)
                current, pending = store.read(version), 0
    if version == 0 or last_id != applied or effective:
        version = store.write(current, batch_id=last_id, after=version)
    source.unpersist()
    return store.read(version)


def refresh_newest(store: VersionedTable, seed: DataFrame | None, batches: DataFrame, cfg: Config) -> DataFrame:
    """Apply only the newest fetch (greatest batch id) to the table."""
    newest = batches.agg(F.max("batch_id").alias("batch_id"))
    return apply_fetches(store, seed, batches.join(newest, "batch_id", "left_semi"), cfg)
