"""How much of a day's results is known some days later.

A delivery holds a shard's results for one day until the next delivery of
that day replaces it.  So each delivery counts for a range of ages, and one
aggregate by account and range is enough to know every age's totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpacer.config import Config
from adpacer.functions.columns import ratio
from adpacer.operators.joins import bounded_broadcast
from adpacer.operators.restatement import DELIVERY_KEY

MEASURES = {"cost": "metrics_cost_micros", "conversions": "metrics_conversions", "value": "metrics_conversions_value"}


def reporting_delay(stats: DataFrame, cfg: Config) -> DataFrame:
    """Share of cost, conversions and value known 1 to 29 days after the day itself, per account.

    Step k compares what was known after k days with what was known a day
    later, over all days old enough for both.  A share is the product of the
    steps from its age on, so young days count as far as they go.  A share above 1
    means that results are later revised downwards.
    """
    last_age = cfg.long_window - 1
    by_load = Window.partitionBy(*DELIVERY_KEY).orderBy("load_date")
    age = F.datediff("load_date", "segments_date")
    deliveries = stats.where("load_date is not null").select(*DELIVERY_KEY, "load_date").distinct().select(
        *DELIVERY_KEY, "load_date", F.greatest(age, F.lit(1)).alias("from_age"),
        F.coalesce(F.least(F.lead(age).over(by_load) - 1, F.lit(last_age + 1)), F.lit(last_age + 1)).alias("to_age"))
    ranged = stats.join(bounded_broadcast(deliveries, cfg.broadcast_row_limit), [*DELIVERY_KEY, "load_date"], "left")
    complete = F.least(F.datediff(F.lit(cfg.as_of), "segments_date") - 1, F.lit(last_age))
    sums = ranged.groupBy("customer_id", "from_age", "to_age", complete.alias("last_step")).agg(
        *[F.sum(column).alias(name) for name, column in MEASURES.items()])
    steps = sums.withColumn("days_after", F.explode(F.sequence(F.lit(1), F.lit(last_age))))
    step, old_enough = F.col("days_after"), F.col("days_after") <= F.col("last_step")

    def known(name: str, at: Column) -> Column:
        return F.sum(F.when(old_enough & at.between(F.col("from_age"), F.col("to_age")), F.col(name)))

    shares = steps.groupBy("customer_id", "days_after").agg(*[
        F.coalesce(ratio(F.coalesce(known(name, step), F.lit(0)), known(name, step + 1)), F.lit(1.0)).alias(name)
        for name in MEASURES])
    onwards = Window.partitionBy("customer_id").orderBy(F.col("days_after").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return shares.select("customer_id", "days_after", *[F.product(name).over(onwards).alias(f"{name}_share") for name in MEASURES])
