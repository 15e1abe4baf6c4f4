"""Connected components of a link table, by alternating star contraction.

Every round rewires each node's larger neighbours to its smallest one (large
star), then its smaller neighbours (small star), until each component is a
star around its smallest node.  The number of rounds grows with the logarithm
of a component's size.  Minima are pre-aggregated before the shuffle, and a
much-linked node is only ever on the splittable side of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personyear.llm.scratch import Scratch


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges (hi, lo) with lo < hi."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
             .distinct())
    least = large.groupBy("hi").agg(F.min("lo").alias("m"))
    return (large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionAll(least.select("hi", F.col("m").alias("lo"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b; any
    orderable type), the component being its smallest node.

    Null ends and self-links are ignored; repeated links count once.  No
    links give an empty result.
    """
    scratch = Scratch(edges.sparkSession, "components")
    now = scratch.write(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .distinct(), "0")
    seen, step = None, 0
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen, step = mark, step + 1
        now = scratch.write(_stars(now), str(step))
        scratch.drop(str(step - 1))
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
