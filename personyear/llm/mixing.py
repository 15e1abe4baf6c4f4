"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word target.  Whole epochs of a source come first; what
is left of its target is drawn by Efraimidis-Spirakis sampling: a document's
key is an exponential variate divided by its quality weight, documents are
taken in key order, and a running sum of sizes stops at the budget.

Only native expressions are used.  The running sum is not one sort per
source: sizes are summed over narrow cells of the key first, the cell in
which the budget ends is found from those sums, and only that cell's
documents are sorted.  Cells are equal steps of the key's logarithm, so a cell
expects at most 1 / (e * CELLS_PER_UNIT) of a source whatever the weights are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personyear.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
CELLS_PER_UNIT = 512


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """A weight from 0.25 to 1: the share of letters, digits and white space,
    so text full of symbols is drawn later."""
    plain = F.try_divide(F.length(F.translate(text, "#$%&*+<=>@[\\]^_`{|}~", "")), F.length(text))
    return F.coalesce(F.greatest(F.lit(0.25), F.least(F.lit(1.0), 4 * plain - 3)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """Targets per source: ``share`` times all words, split by weight; no
    target is above ``most_epochs`` times its source's words, and the excess
    goes to the others by weight.

    ``sizes`` has (source, source_size), ``weights`` (source, weight > 0); both
    have one row per source that the mix names.  Filling sources in order of
    capacity per weight gives the same result as sharing again and again.
    """
    cap = F.lit(most_epochs) * F.col("source_size")
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (_join_source(sizes, weights)
            .withColumn("cap", cap.cast("double"))
            .withColumn("level", left / F.sum("weight").over(after))
            # The level rises until the first source that isn't filled up; it is that of all later ones.
            .withColumn("level", F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
            .withColumn("level", F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")).alias("target")))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most_epochs: float = 2.0, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, ``size`` and ``source_size`` in words, its
    source's ``target``, and ``taken``: the words that the mix takes of it,
    repeats counted (a multiple of its size).

    ``weights`` has (source, weight) for every source, null included.  The
    last document taken is the one that brings a source nearest to its
    target.  The same rows and seed give the same mix.  Null and empty texts
    have size 0 and take nothing; repeated rows are drawn one by one in a
    fixed order.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    text = F.col(text_col)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) + F.lit(0.5)) / F.lit(float(2**53))
    slim = scratch.write(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
                    (-F.log(uniform) / quality_weight(text)).alias("key"))
        .withColumn("cell", F.floor(F.log("key") * CELLS_PER_UNIT)), "sizes")

    cells = slim.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = (source_targets(sizes, weights, share, most_epochs)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    edges = (_join_source(cells, targets)
             .where("before <= budget and budget < before + words").select("source", "cell", "before"))
    plan = scratch.write(_join_source(targets, edges.withColumnRenamed("cell", "edge"), "left"), "plan")

    rows = _join_source(slim, F.broadcast(plan) if _few(plan) else plan)
    inner = rows.where("cell = edge").withColumn(
        "upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "id", "size")
                                                     .rowsBetween(Window.unboundedPreceding, 0)))
    outer = rows.where("not (cell <=> edge)").withColumn("upto", F.lit(None).cast("long"))
    # No edge: the budget is 0 or, by rounding, everything.
    extra = (F.when(F.col("edge").isNull(), F.col("budget") >= F.col("source_size"))
             .when(F.col("cell") != F.col("edge"), F.col("cell") < F.col("edge"))
             .otherwise(F.col("upto") - F.col("size") / 2 <= F.col("budget")))
    return inner.unionByName(outer).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * (F.col("epochs") + extra.cast("long"))).alias("taken"))


def _join_source(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null matching null."""
    return a.join(b.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")), how).drop("its_source")


def _few(plan: DataFrame, limit: int = 10_000) -> bool:
    """Whether the plan (one row per source) is small enough to broadcast."""
    return len(plan.select(F.lit(1)).take(limit + 1)) <= limit


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0), source_col: str = "source") -> DataFrame:
    """Weights for sources in code point order, null last, repeating ``cycle``."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return (docs.select(F.col(source_col).alias("source")).distinct()
            .select("source", F.get(values, F.pmod(rank, F.lit(len(cycle)))).alias("weight")))
