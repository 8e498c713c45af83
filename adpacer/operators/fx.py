"""Exchange rates: reading landed rate fetches and upserting the rate table.

A rate is the number of ``base_currency`` units per one ``target_currency``
unit, so amounts convert to the target by division.  Each fetch lands as one
row with the raw JSON array it returned; the table is upserted on
``(date, base_currency)`` and keeps a rolling retention window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpacer.config import Config
from adpacer.functions.columns import numeric_text
from adpacer.functions.payloads import STRICT_JSON, json_elements
from adpacer.operators.latest import latest_per_key

QUOTE_FIELDS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("rate", T.StringType()),
])
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
RATE_COLUMNS = ["date", "base_currency", "target_currency", "rate"]
MERGE_KEY = ["date", "base_currency"]


def fx_quote_rows(batches: DataFrame) -> DataFrame:
    """One row per element of each fetch's JSON array, in arrival order.

    An unparsable or non-array body gives no rows; an element that is not
    an object gives a row of NULLs.  ``rate`` is the number
    or numeric text, NULL otherwise.  ``target_currency`` is the currency
    the fetch was requested for.
    """
    parsed = batches.select("batch_id", F.col("base_currency").alias("target_currency"),
                            json_elements("body").alias("_elements"))
    rows = parsed.select("batch_id", "target_currency", F.posexplode("_elements").alias("position", "_text"))
    rows = rows.withColumn("_e", F.from_json("_text", QUOTE_FIELDS, STRICT_JSON))
    return rows.select(
        "batch_id", F.col("position").cast("long").alias("position"),
        F.col("_e.date").alias("date"), F.col("_e.quote").alias("quote"),
        numeric_text("_e.rate").alias("rate"), "target_currency",
    )


def fx_batch_quotes(quote_rows: DataFrame) -> DataFrame:
    """Valid quotes of each fetch, the last one per day and currency kept.

    Valid: an ISO calendar day, a non-empty currency and a rate (0 allowed).
    """
    day = F.when(F.col("date").rlike(ISO_DAY), F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    valid = (quote_rows.withColumn("_day", day)
             .where(F.col("_day").isNotNull() & F.col("quote").isNotNull() & (F.col("quote") != "")
                    & F.col("rate").isNotNull()))
    last = latest_per_key(valid, ["batch_id", "_day", "quote"], [F.col("position").desc()])
    return last.select("batch_id", F.col("_day").alias("date"), F.col("quote").alias("base_currency"),
                       "target_currency", "rate")


def fx_merge_source(batch_quotes: DataFrame) -> DataFrame:
    """The rows each fetch upserts: its quotes minus the target's own, plus
    rate 1.0 for the target on every date the fetch has a valid quote."""
    others = batch_quotes.where(F.col("base_currency") != F.col("target_currency"))
    identity = batch_quotes.select("batch_id", "date", "target_currency").distinct().select(
        "batch_id", "date", F.col("target_currency").alias("base_currency"), "target_currency",
        F.lit(1.0).alias("rate"))
    return others.select("batch_id", *RATE_COLUMNS).unionByName(identity.select("batch_id", *RATE_COLUMNS))


def fx_lookback(rates: DataFrame | None, cfg: Config) -> DataFrame:
    """How far back the next fetch reaches: 30 days into an empty table, else 3."""
    spark_rows = rates.agg(F.count("*").alias("row_count")) if rates is not None else None
    if spark_rows is None:
        raise ValueError("pass an empty table for a missing rate table")
    lookback = F.when(F.col("row_count") == 0, F.lit(cfg.fx_first_lookback)).otherwise(F.lit(cfg.fx_lookback))
    return spark_rows.select(
        F.col("row_count").cast("long"), lookback.cast("int").alias("lookback_days"),
        F.date_sub(F.lit(cfg.as_of), lookback.cast("int")).alias("start_date"))


def fx_merge(current: DataFrame, source: DataFrame, as_of: dt.date, keep_days: int = 30) -> DataFrame:
    """Upsert ``source`` into ``current`` on (date, base_currency), with retention.

    A matched row takes the new rate and keeps its target currency; a new
    key is inserted; a table row not in the source and dated before
    ``as_of - keep_days`` is deleted.  The caller skips empty sources, which
    change nothing.
    """
    t = current.select(*[F.col(c).alias(f"t_{c}") for c in RATE_COLUMNS])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in RATE_COLUMNS])
    j = t.join(s, (t["t_date"] == s["s_date"]) & (t["t_base_currency"] == s["s_base_currency"]), "full")
    in_source = F.col("s_date").isNotNull()
    in_table = F.col("t_date").isNotNull()
    cutoff = F.date_sub(F.lit(as_of), keep_days)
    keep = in_source | (F.col("t_date") >= cutoff)
    return j.where(keep).select(
        F.coalesce("s_date", "t_date").alias("date"),
        F.coalesce("s_base_currency", "t_base_currency").alias("base_currency"),
        F.when(in_table, F.col("t_target_currency")).otherwise(F.col("s_target_currency")).alias("target_currency"),
        F.when(in_source, F.col("s_rate")).otherwise(F.col("t_rate")).alias("rate"),
    )


def utc_day(ts_col: str, session_tz: str):
    """The UTC calendar day of a timestamp column."""
    return F.to_date(F.to_utc_timestamp(F.col(ts_col), session_tz))


FETCH_SCHEMA = T.StructType([
    T.StructField("fetch_index", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("cutoff", T.DateType()),
    T.StructField("prev_cutoff", T.DateType()),
])


def fx_merge_many(current: DataFrame, sources: DataFrame, fetches: DataFrame, n: int, first_cutoff: dt.date,
                  last_cutoff: dt.date, target: str) -> DataFrame:
    """The state after upserting ``n`` fetches in order, in one pass.

    ``sources`` holds the merge rows of every fetch with its ``batch_id``;
    ``fetches`` has one row per applied fetch: its position (1..n) and its
    retention cutoff (``as_of - keep_days``), with cutoffs non-decreasing in
    fetch order.  Under that order a key is purged by every fetch whose
    cutoff is past its date and which does not carry it, so its final state
    follows from its last appearance alone:

    - it survives when the last fetch carries it, or its date is on or after
      the last cutoff (no fetch purges it);
    - its rate is the one of its last appearance, else the table's;
    - it keeps the table's target currency when it was in the table and no
      purge hit it before its last appearance; otherwise it was inserted by a
      fetch and carries the fetch's target.

    Equivalent to applying ``fx_merge`` once per fetch, without a chain of
    ``n`` joins.
    """
    f = F.broadcast(fetches)
    rows = sources.join(f.select("batch_id", "fetch_index", "cutoff"), "batch_id")
    key = MERGE_KEY
    per_key = rows.groupBy(*key).agg(
        F.max("fetch_index").alias("last_fetch"),
        F.max_by("rate", "fetch_index").alias("last_rate"),
        F.max_by("cutoff", "fetch_index").alias("last_fetch_cutoff"),
        F.count(F.when(F.col("cutoff") > F.col("date"), F.lit(1))).alias("carried_past_cutoff"),
    )
    # First fetch whose cutoff is past each date: dates in [prev_cutoff, cutoff)
    # of fetch i map to i (none for a further fetch on one day); earlier dates to 1; later dates to n + 1.
    first_purge = f.where(F.col("prev_cutoff") < F.col("cutoff")).select(
        F.explode(F.sequence("prev_cutoff", F.date_sub("cutoff", 1))).alias("date"), "fetch_index")
    t = current.select(*[F.col(c).alias(f"t_{c}") for c in RATE_COLUMNS])
    j = per_key.join(t, (per_key["date"] == t["t_date"]) & (per_key["base_currency"] == t["t_base_currency"]), "full")
    j = j.select("*", F.coalesce("date", "t_date").alias("_date"),
                 F.coalesce("base_currency", "t_base_currency").alias("_base"))
    j = j.join(F.broadcast(first_purge.withColumnRenamed("date", "_date").withColumnRenamed(
        "fetch_index", "_first_purge")), "_date", "left")
    d = F.col("_date")
    first = F.coalesce(F.col("_first_purge"),
                       F.when(d < F.lit(first_cutoff), F.lit(1)).otherwise(F.lit(n + 1)))
    last = F.col("last_fetch")
    before_last_in_range = F.col("carried_past_cutoff") - F.when(F.col("last_fetch_cutoff") > d, 1).otherwise(0)
    purged_before_last = F.greatest(last - first, F.lit(0)) > before_last_in_range
    in_table = F.col("t_date").isNotNull()
    survives = F.coalesce(last == n, F.lit(False)) | (d >= F.lit(last_cutoff))
    keeps_target = in_table & (last.isNull() | ~F.coalesce(purged_before_last, F.lit(False)))
    return j.where(survives).select(
        d.alias("date"), F.col("_base").alias("base_currency"),
        F.when(keeps_target, F.col("t_target_currency")).otherwise(F.lit(target)).alias("target_currency"),
        F.when(last.isNotNull(), F.col("last_rate")).otherwise(F.col("t_rate")).alias("rate"),
    )
