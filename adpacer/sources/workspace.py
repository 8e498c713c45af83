"""Where jobs write the tables they produce.

Written tables go below the shared folder the session names in
``spark.checkpoint.dir``; without one, below the SQL warehouse folder.  Each
job run takes a fresh sub-folder, so runs never overwrite each other.

Daily runs that build on each other name one folder in
``spark.adpacer.tablesDir``.  All jobs then keep their rate table, restated
facts and reports there, and each run continues from what the last one left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.adpacer.workDir"
TABLES_DIR_CONF = "spark.adpacer.tablesDir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and stream checkpoints."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_dir(spark)}/adpacer-runs/{job}-{uuid.uuid4().hex}"


def tables_dir(spark: SparkSession, job: str) -> str:
    """The folder of the tables kept between runs; a new one for this run of ``job`` if the session names none."""
    kept = spark.conf.get(TABLES_DIR_CONF, None)
    return kept.rstrip("/") if kept else run_dir(spark, job)
