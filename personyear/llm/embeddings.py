"""Near-duplicate embeddings by exact tiled comparison along principal axes.

Vectors of one label are compared with each other.  Rotating them onto the
principal axes of all vectors keeps every cosine and puts the most variance
first.  They are cut into tiles along the first axis, and each pair of tiles is
one piece of work: the products of the leading axes are summed first, what the
other axes can add is at most the product of the two suffix norms, and pairs
that can't reach the threshold stop there.  The rest get their exact cosine.

Equal vectors are compared once, whatever their number, and a task returns a
count and a parent per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from personyear.llm.components import connected_components
from personyear.llm.scratch import Scratch

SLACK = 1e-9  # rounding of the rotated products


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Principal axes (columns, most variance first) of column ``unit`` over
    all rows.  Every task sums its own outer products; one matrix reaches the
    driver."""
    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            x = np.stack(batch["unit"].to_numpy())
            total = total + x.T @ x
        if not np.isscalar(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("unit").mapInPandas(gram, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    cells = np.array([tuple(r) for r in sums.collect()])
    side = int(round(len(cells) ** 0.5))
    matrix = np.zeros(len(cells))
    matrix[cells[:, 0].astype(int)] = cells[:, 1]
    return np.linalg.eigh(matrix.reshape(side, side))[1][:, ::-1]


def close_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float, steps: tuple[int, ...] = (8, 24)
                ) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of unit vectors with x[i] . y[j] >= threshold."""
    p, q = x @ axes, y @ axes
    i = j = None
    begin, dot = 0, 0.0
    for end in (s for s in steps if s < x.shape[1]):
        rest_p = np.linalg.norm(p[:, end:], axis=1)
        rest_q = np.linalg.norm(q[:, end:], axis=1)
        if i is None:
            dot = p[:, :end] @ q[:, :end].T
            i, j = np.nonzero(dot + np.outer(rest_p, rest_q) >= threshold - SLACK)
            dot = dot[i, j]
        else:
            dot = dot + np.einsum("ij,ij->i", p[i, begin:end], q[j, begin:end])
            keep = dot + rest_p[i] * rest_q[j] >= threshold - SLACK
            i, j, dot = i[keep], j[keep], dot[keep]
        begin = end
    if i is None:
        i, j = (a.ravel() for a in np.indices((len(x), len(y))))
    keep = np.einsum("ij,ij->i", x[i], y[j]) >= threshold
    return i[keep], j[keep]


def forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 linked by (i, j), the smallest node of each one's tree."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def dedup_embeddings(vectors: DataFrame, threshold: float = 0.98, tile: int = 1024, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors of its label with
    cosine >= ``threshold``), ``component_id`` (smallest id reachable by links)
    and ``kept`` (whether that is its own id).

    Vectors that are null, zero, or hold null or non-finite components, and
    those with a null label, link with nothing.  Vectors of different lengths
    are never linked.  ``tile`` bounds the vectors that a task holds: two tiles.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    v = F.col("vector")
    finite = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    base = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    peak = F.array_max(F.transform(v, F.abs))
    usable = base.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).where(peak > 0)
    # Scaled before squaring, so that very small or large components keep their digits.
    scaled = F.transform(v, lambda x: x / F.col("peak"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x))
    units = (usable.withColumn("peak", peak).withColumn("scaled", scaled).withColumn("norm", norm)
             .select("id", "label", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit")))
    members = scratch.write(units.withColumn("dims", F.size("unit")), "units")
    distinct = scratch.write(members.groupBy("label", "dims", "unit").agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
                             "distinct")

    links = None
    for (dims,) in distinct.select("dims").distinct().collect():
        part = _tile_links(distinct.where(F.col("dims") == dims), threshold, tile)
        links = part if links is None else links.unionByName(part)
    if links is None:
        return base.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = scratch.write(links, "links")
    counts = links.groupBy("rep").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("parent").alias("b")))
    per_unit = (distinct.join(counts, "rep", "left")
                .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                .select("label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                        F.coalesce("component", "rep").alias("component")))
    found = members.join(per_unit, ["label", "unit"]).select("id", "n", "component")
    return (base.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")))


def _tile_links(distinct: DataFrame, threshold: float, tile: int) -> DataFrame:
    """(rep, n, parent) from every pair of tiles: how many vectors, copies
    counted, ``rep`` links with there, and the smallest it's connected to."""
    axes = principal_axes(distinct)
    first = [float(x) for x in axes[:, 0]]
    lead = F.aggregate(F.zip_with("unit", F.array(*map(F.lit, first)), lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    # Tiles are even steps of the first axis, split further by a hash where they are crowded.
    steps = 64
    ranked = distinct.withColumn("lead", lead).withColumn("step", F.least(F.lit(steps - 1), F.floor((F.col("lead") + 1) * steps / 2)))
    sizes = ranked.groupBy("label", "step").agg(F.count("*").alias("n"))
    run = Window.partitionBy("label").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(run), F.lit(0)))
    # Thin neighbouring steps share a tile; a crowded one is cut into several.
    placed = (ranked.join(sizes, ["label", "step"])
              .withColumn("tile", F.floor((F.col("before") + F.pmod(F.xxhash64("rep"), F.col("n"))) / tile)))
    bounds = placed.groupBy("label", "tile").agg(F.min("lead").alias("lo"), F.max("lead").alias("hi"))
    reach = (2 - 2 * threshold) ** 0.5 + SLACK  # unit vectors this similar are no further apart on any axis
    a, b = bounds.alias("a"), bounds.alias("b")
    work = (a.join(b, F.expr(f"a.label = b.label and a.tile <= b.tile and b.lo <= a.hi + {reach} and a.lo <= b.hi + {reach}"))
            .select(F.col("a.label").alias("label"), F.col("a.tile").alias("left"), F.col("b.tile").alias("right")))
    work = (work.select("label", "left", "right", F.col("left").alias("tile"))
            .unionAll(work.where("left < right").select("label", "left", "right", F.col("right").alias("tile"))))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rep", ignore_index=True)
        x = np.stack(rows["unit"].to_numpy())
        copies, where = rows["copies"].to_numpy(), rows["tile"].to_numpy()
        if key[1] == key[2]:
            i, j = close_pairs(x, x, axes, threshold)
            i, j = i[i < j], j[i < j]
        else:
            left, right = np.flatnonzero(where == key[1]), np.flatnonzero(where == key[2])
            i, j = close_pairs(x[left], x[right], axes, threshold)
            i, j = left[i], right[j]
        n = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        reps = rows["rep"].to_numpy()
        out = pd.DataFrame({"rep": reps, "n": n.astype(np.int64), "parent": reps[forest(i, j, len(x))]})
        return out[n > 0]

    kind = distinct.schema["rep"].dataType.simpleString()
    return (placed.select("label", "tile", "rep", "copies", "unit").join(work, ["label", "tile"])
            .groupBy("label", "left", "right").applyInPandas(compare, f"rep {kind}, n long, parent {kind}"))
