"""Rate fetches applied as a stream, each micro-batch in fetch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adpacer import schemas
from adpacer.config import Config
from adpacer.plans.fx_refresh import apply_fetches
from adpacer.sources.versioned import VersionedTable


def read_fetch_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landed fetches at ``path``, a file or a folder of files, as a stream of ``fx_batches`` rows.

    All files that wait are taken as one micro-batch, because the fetches of
    several files are in order only together.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    # As a pattern, because a stream reads a single file only through one.
    return spark.readStream.schema(schemas.FX_BATCHES).parquet(f"{folder}/{{{name}}}")


def start_fx_stream(fetches: DataFrame, store: VersionedTable, seed: DataFrame | None, cfg: Config,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert every landed fetch into ``store``.

    The stream's checkpoint records which files were processed; the table's
    commit log records the last applied fetch, so a micro-batch replayed
    after a failure skips the fetches it already applied.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_fetches(store, seed, batch, cfg)

    writer = fetches.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
