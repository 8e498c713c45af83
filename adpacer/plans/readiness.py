"""Input readiness: does each source the report needs have rows?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINESS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("ready", T.BooleanType()),
])


def source_readiness(spark: SparkSession, sources: dict[str, DataFrame | None]) -> DataFrame:
    """One row per source with its row count, plus an ``all`` row.

    A missing source (None) counts as 0 rows and is not ready.  Counts are
    aggregates over each source; no rows reach the driver.
    """
    parts = []
    for name, df in sources.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "source string, rows long"))
        else:
            parts.append(df.agg(F.count("*").cast("long").alias("rows")).select(F.lit(name).alias("source"), "rows"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    each = counts.select("source", "rows", (F.col("rows") > 0).alias("ready"))
    total = counts.agg(F.sum("rows").cast("long").alias("rows"), F.min(F.col("rows") > 0).alias("ready")).select(
        F.lit("all").alias("source"), "rows", "ready")
    return each.unionByName(total)
