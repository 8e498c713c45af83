"""Portfolio bidding strategies, owned by the accounts or by their manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.functions.columns import first_nonzero
from adpacer.operators.latest import latest_per_key

UNION_COLUMNS = ["strategy_id", "name", "type", "target_cpa", "target_roas", "ownership"]


def _normalised(df: DataFrame, prefix: str, cpa_max: str, roas_max: str, ownership: str) -> DataFrame:
    return df.select(
        F.col(f"{prefix}id").alias("strategy_id"),
        F.col(f"{prefix}name").alias("name"),
        F.col(f"{prefix}type").alias("type"),
        (first_nonzero(f"{prefix}target_cpa_target_cpa_micros", f"{prefix}{cpa_max}") / 1e6).alias("target_cpa"),
        first_nonzero(f"{prefix}target_roas_target_roas", f"{prefix}{roas_max}").alias("target_roas"),
        F.lit(ownership).alias("ownership"),
        "segments_date", "source_suffix", "load_date",
    )


def strategy_rows(strategies: DataFrame, accessible: DataFrame | None = None) -> DataFrame:
    """All strategy rows with normalised targets, keeping their dates."""
    owned = _normalised(strategies, "bidding_strategy_",
                        "maximize_conversions_target_cpa_micros",
                        "maximize_conversion_value_target_roas", "LOCAL")
    if accessible is None:
        return owned
    shared = _normalised(accessible, "accessible_bidding_strategy_",
                         "max_conversions_target_cpa_micros",
                         "max_conversion_value_target_roas", "MANAGER")
    return owned.unionByName(shared)


def strategy_union(strategies: DataFrame, accessible: DataFrame | None = None) -> DataFrame:
    """Owned rows tagged LOCAL plus accessible rows tagged MANAGER, all kept.

    Targets: CPA is the first non-zero of the target-CPA and
    maximize-conversions fields, in currency units; ROAS the first non-zero
    of the target-ROAS and maximize-value fields.  Without an accessible
    table only LOCAL rows are returned.
    """
    return strategy_rows(strategies, accessible).select(*UNION_COLUMNS)


def portfolio_strategies(rows: DataFrame) -> DataFrame:
    """One row per strategy id, every field from one single union row.

    ``rows`` is ``strategy_rows``.  The representative is an owned row when
    there is one, then the newest strategy date and load, so the choice is
    repeatable.
    """
    order = [
        (F.col("ownership") == "LOCAL").desc(),
        F.col("segments_date").desc(), F.col("load_date").desc(), F.col("source_suffix").asc(),
        F.col("target_cpa").desc_nulls_last(), F.col("target_roas").desc_nulls_last(),
        F.col("name").asc_nulls_last(), F.col("type").asc_nulls_last(),
    ]
    return latest_per_key(rows, ["strategy_id"], order).select(*UNION_COLUMNS)
