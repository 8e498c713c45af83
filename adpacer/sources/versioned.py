"""A table stored as complete versions, for single-writer atomic replacement.

Each state is written in full to a new folder; only after the write succeeds
is a commit row naming that folder appended to the table's commit log, so a
failed attempt leaves nothing in the way of the next.  Readers take
the newest committed version, so a failed write is never visible and a
reader never sees a half-written state.  The log also records which input
batch produced each version, which makes replays detectable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpacer.sources.tables import try_read

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("folder", T.StringType()),
])


class VersionedTable:
    def __init__(self, spark: SparkSession, location: str, schema: T.StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.location}/commits"

    def commits(self) -> DataFrame | None:
        return try_read(self.spark, self._log, COMMIT_SCHEMA)

    def head(self) -> tuple[int, int | None] | None:
        """(version, batch id) of the newest commit, or None for a new table."""
        log = self.commits()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "batch_id").first()
        return None if row is None else (row["version"], row["batch_id"])

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest committed state, or the given committed version."""
        log = self.commits()
        if log is None:
            return None
        if version is not None:
            log = log.where(F.col("version") == version)
        row = log.orderBy(F.col("version").desc()).select("folder").first()
        return None if row is None else self.spark.read.schema(self.schema).parquet(f"{self.location}/{row['folder']}")

    def write(self, df: DataFrame, batch_id: int | None = None, after: int | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns the version.

        ``after`` is the version the caller last read, which saves reading
        the commit log again (the table has a single writer).
        """
        if after is None:
            head = self.head()
            after = 0 if head is None else head[0]
        version = after + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.location}/{folder}")
        commit = self.spark.createDataFrame(
            [(version, batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), folder)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self._log)
        return version
