"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpacer.sources.versioned import VersionedTable


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with the schema it was written with."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Replace the table at ``location`` with ``df`` as a whole and return it read back.

    The earlier state stays readable until the new one is complete, and also
    when writing fails.
    """
    table = VersionedTable(df.sparkSession, location, df.schema)
    return table.read(table.write(df))
