"""Reading the export families and other input tables.

A family is stored either as one Parquet file ``<root>/<name>.parquet`` or as
a folder ``<root>/<name>``, possibly partitioned by ``source_suffix`` and
``load_date`` (one sub-folder per manager shard and ingestion day).  Both are
read with the declared schema, so the shard suffix is always a string and
every shard of a family comes back as one table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpacer import schemas


def table_path(root: str, name: str) -> list[str]:
    """Candidate locations of a table below ``root``, most specific first."""
    root = root.rstrip("/")
    return [f"{root}/{name}.parquet", f"{root}/{name}"]


def _is_missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def try_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a Parquet table with a declared schema, or None if it is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing(err):
            return None
        raise


def find_table(spark: SparkSession, root: str, name: str) -> str:
    """The file or folder that holds a table, for readers that take a path."""
    for path in table_path(root, name):
        if try_read(spark, path, schemas.TABLES[name]) is not None:
            return path
    raise FileNotFoundError(f"table {name!r} not found below {root}")


def scan_family(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every shard of one export family as a single table.

    Raises if the family does not exist; see ``scan_optional_family``.
    """
    df = scan_optional_family(spark, root, name, schema)
    if df is None:
        raise FileNotFoundError(f"table {name!r} not found below {root}")
    return df


def scan_optional_family(spark: SparkSession, root: str, name: str,
                         schema: T.StructType | None = None) -> DataFrame | None:
    """Read a family, or return None when no table of that name exists."""
    schema = schema or schemas.TABLES[name]
    for path in table_path(root, name):
        df = try_read(spark, path, schema)
        if df is not None:
            return df.select(*schema.fieldNames())
    return None


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed table with no rows."""
    return spark.createDataFrame([], schema)


def scan_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a family, or an empty table with its schema when it is absent."""
    df = scan_optional_family(spark, root, name)
    return df if df is not None else empty_table(spark, schemas.TABLES[name])


def scan_load_window(df: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Keep rows ingested on or after ``as_of - days``.

    On a table partitioned by ``load_date`` this becomes a partition filter,
    so older ingestion folders are never opened.
    """
    return df.where(F.col("load_date") >= F.date_sub(F.lit(as_of), days))


class Tables:
    """Lazy access to the input tables below one root folder.

    ``overrides`` replaces named tables, for example with the restated
    facts or a refreshed rate table of the same run.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame | None] = dict(overrides or {})

    def optional(self, name: str) -> DataFrame | None:
        if name not in self._cache:
            self._cache[name] = scan_optional_family(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        df = self.optional(name)
        if df is None:
            raise FileNotFoundError(f"table {name!r} not found below {self.root}")
        return df

    def or_empty(self, name: str) -> DataFrame:
        df = self.optional(name)
        return df if df is not None else empty_table(self.spark, schemas.TABLES[name])
