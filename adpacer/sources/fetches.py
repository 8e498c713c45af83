"""Raw rate fetches landed as files: one JSON array per file.

A fetch job that saves each API response as a file (named
``<batch_id>-<currency>.json``) lands the same information as one row of
``fx_batches``.  Reading the folder with ``wholetext`` keeps each body
whole, so element order within a fetch is preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpacer import schemas

FILE_NAME = r"([0-9]+)-([A-Za-z]{3})\.json$"


def read_fetch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed fetch files as ``fx_batches`` rows.

    ``batch_id`` and the requested currency come from the file name; the
    fetch time is the file's modification time.  ``start_date`` is not
    recorded in a bare response and is left NULL.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
           .select("path", "modificationTime", F.decode("content", "UTF-8").alias("body")))
    return raw.select(
        F.regexp_extract("path", FILE_NAME, 1).cast("long").alias("batch_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.upper(F.regexp_extract("path", FILE_NAME, 2)).alias("base_currency"),
        F.lit(None).cast("string").alias("start_date"),
        "body",
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.FX_BATCHES.fields])
