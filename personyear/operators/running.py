"""Running totals over groups too large for one task.

A window function gathers a whole group in one task.  Here the rows are split by
ranges of the group and its order, so a large group spans many tasks; each adds
up its own rows, and what the parts before it come to is added from a table with
one row per group and part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, group: list[str], order: list[str], value: str | Column, out_col: str, path: str,
            total: Callable = F.sum, combine: Callable[[Column, Column], Column] | None = None,
            before: bool = False) -> DataFrame:
    """``rows`` with ``out_col``, the ``total`` of ``value`` from the start of its
    group up to the row in ascending ``order`` (or up to the one before it).

    ``combine`` joins the totals of two parts; it is a sum unless given.  Rows
    equal in ``order`` come in any order.  The split is written to ``path``, as it
    is sampled and must stay the same for both steps.
    """
    combine = combine or (lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    value = F.col(value) if isinstance(value, str) else value
    # The last key splits rows that are equal in everything else, such as one hot instant.
    (rows.withColumn("_value", value).withColumn("_split", F.monotonically_increasing_id())
     .repartitionByRange(*group, *order, "_split").withColumn("_part", F.spark_partition_id()).write.mode("overwrite").parquet(path))
    split = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = split.groupBy(*group, "_part").agg(total("_value").alias("_value")).select(
        *[F.col(g).alias(f"_{g}_") for g in group], F.col("_part").alias("_of"), total("_value").over(earlier).alias("_before"))
    same = F.col("_part") == F.col("_of")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}_"))
    own = Window.partitionBy("_part", *group).orderBy(*order, "_split").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return (split.withColumn("_own", total("_value").over(own)).join(parts, same)
            .withColumn(out_col, combine(F.col("_before"), F.col("_own")))
            .drop("_value", "_split", "_part", "_of", "_before", "_own", *[f"_{g}_" for g in group]))


def rank_in_groups(rows: DataFrame, group: list[str], order: list[str], out_col: str, path: str) -> DataFrame:
    """``rows`` numbered from 1 within their group in ascending ``order``."""
    return running(rows, group, order, F.lit(1).cast("long"), out_col, path)
