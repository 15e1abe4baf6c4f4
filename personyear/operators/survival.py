"""Product-limit (Kaplan-Meier) estimates from times that may be cut short."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_limit(times: DataFrame, group: str, time: str, happened: str) -> DataFrame:
    """Survival per ``group`` at time 0 and at every time at which something happened.

    ``times`` has a row per person: the ``time`` (a whole number from 0) at which
    it ``happened``, or until which the person was followed without it.  Persons
    are at risk up to their own time, that one included.  Only the counts per
    group and time are put in order, so the windows are as long as the follow-up.
    """
    start = times.select(group).distinct().select(group, F.lit(0).cast("long").alias(time), F.lit(0).cast("long").alias("n"),
                                                  F.lit(0).cast("long").alias("n_events"))
    counts = (times.groupBy(group, F.col(time).cast("long").alias(time))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(happened).alias("n_events"))
              .unionByName(start).groupBy(group, time).agg(F.sum("n").alias("n"), F.sum("n_events").alias("n_events")))
    onwards = Window.partitionBy(group).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy(group).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("n_at_risk", F.sum("n").over(onwards)).where(f"n_events > 0 or {time} = 0")
            .withColumn("survival", F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(so_far))
            .select(group, time, "n_at_risk", "n_events", "survival"))
