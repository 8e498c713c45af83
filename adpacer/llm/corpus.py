"""Reading corpus tables and keeping intermediate results that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpacer.sources.workspace import run_dir

#: Row bound below which a narrow table of ids or counts may be broadcast.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Later steps reread the files instead of computing ``df`` again, also
    after an executor is lost.  The folder is new for each call.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
