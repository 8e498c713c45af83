"""Join helpers that keep large tables from being shuffled needlessly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast if it has at most ``max_rows`` rows.

    When the session has a checkpoint folder, the table is first written
    there as a checkpoint: the count reads it, the join that uses it reads
    the same snapshot instead of computing it again, and a lost executor
    loses nothing.  Without a checkpoint folder the table is counted and
    recomputed by the join.  A table over the bound is returned unmarked,
    so the join falls back to a shuffle join, where adaptive execution can
    still split skewed keys.
    """
    if small.sparkSession.sparkContext.getCheckpointDir():
        small = small.checkpoint(eager=True)
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
