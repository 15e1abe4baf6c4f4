"""Writing tables to the shared folder.

A *current table* (one row per record id, its latest-loaded version) is
kept as a series of complete snapshots ``<root>/batch=<n>``.  An update
from a full extract writes the next snapshot outright; an update from a
partial extract (or a streaming batch) reads the newest complete snapshot,
merges the new rows into it and writes the next one.  Readers take the
newest snapshot that has finished
(``_SUCCESS``).  Nothing is ever overwritten in place, so a job lost half
way leaves the previous snapshot intact, and rewriting the same snapshot
number (a replayed streaming batch) gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.operators.versions import current_versions

SNAPSHOT_PREFIX = "batch="


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_snapshots(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete snapshots under ``root``, ascending."""
    jvm, fs = _fs(spark, root)
    rpath = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(rpath):
        return []
    ids = []
    for status in fs.listStatus(rpath):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def read_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot under ``root``."""
    ids = committed_snapshots(spark, root)
    if not ids:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(f"{root}/{SNAPSHOT_PREFIX}{ids[-1]}")


def publish_current_table(updates: DataFrame, root: str, id_col: str,
                          ts_col: str = "ingested_at", snapshot: int | None = None,
                          merge: bool = True) -> DataFrame:
    """Write the current versions of ``updates`` as a new snapshot of the
    table under ``root`` (the next number, or ``snapshot``), merged by id
    into the previous snapshot unless ``merge`` is false.

    Per id the row with the greatest ``ts_col`` wins, so replaying old rows
    or re-sent copies changes nothing.  Returns the snapshot as written.
    """
    spark = updates.sparkSession
    ids = committed_snapshots(spark, root)
    number = snapshot if snapshot is not None else (ids[-1] + 1 if ids else 0)
    earlier = [i for i in ids if i < number] if merge else []
    merged = current_versions(updates, id_col, ts_col)
    if earlier:
        previous = spark.read.parquet(f"{root}/{SNAPSHOT_PREFIX}{earlier[-1]}")
        merged = current_versions(previous.unionByName(updates.select(*previous.columns)),
                                  id_col, ts_col)
    path = f"{root}/{SNAPSHOT_PREFIX}{number}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- current tables split into id ranges --------------------------------------
#
# Layout: <root>/batch=<n>/range=<k>/part-*.parquet, and <root>/manifest/batch=<n>,
# a small table that names, for every range, the batch holding its current rows.
# Range k holds ids in [k * width, (k + 1) * width).  A batch rewrites only the
# ranges its rows fall in; record ids grow with time, so a batch of new loads
# and late corrections touches a few ranges, not the whole table.

RANGE_COL = "range"
FILES_PER_RANGE = 4


def _range_index(id_col: str, width: int):
    # A null id (never expected) gets range -1 rather than a null folder.
    return F.coalesce(F.floor(F.col(id_col) / F.lit(width)).cast("long"), F.lit(-1).cast("long"))


def ranged_snapshot_paths(spark: SparkSession, root: str,
                          before: int | None = None) -> dict[int, str]:
    """For each id range, the folder holding its current rows, from the newest
    complete manifest (below ``before``, if given)."""
    numbers = [n for n in committed_snapshots(spark, f"{root}/manifest") if before is None or n < before]
    if not numbers:
        return {}
    rows = spark.read.parquet(f"{root}/manifest/{SNAPSHOT_PREFIX}{numbers[-1]}").collect()
    return {k: f"{root}/{SNAPSHOT_PREFIX}{n}/{RANGE_COL}={k}" for k, n in sorted(rows)}


def _written_ranges(spark: SparkSession, path: str) -> set[int]:
    """The ranges that a batch has rows of."""
    jvm, fs = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path))]
    return {int(n[len(RANGE_COL) + 1:]) for n in names if n.startswith(f"{RANGE_COL}=")}


def rewrite_ranges(updates: DataFrame, root: str, batch: int, range_of: Column, spread_by: str,
                   merge: Callable[[DataFrame], DataFrame], touched: list[int] | None = None, keep_old: bool = True) -> None:
    """Write the ranges that ``updates`` fall in anew, as batch number ``batch`` of
    the table under ``root``: what ``merge`` makes of their old rows and the updates.

    ``range_of`` numbers the range of a row before and after the merge, and columns
    that one side lacks are null there.  ``touched`` names the ranges where the
    updates alone don't (a range may end up empty); without ``keep_old`` their old
    rows go.  Rewriting the same batch number gives the same folders, so a replayed
    micro-batch changes nothing.  What reaches the Spark driver grows with the number of
    ranges, not rows; a range is written as :data:`FILES_PER_RANGE` files at most.
    """
    spark = updates.sparkSession
    if touched is None:
        touched = [r[0] for r in updates.select(range_of.alias(RANGE_COL)).distinct().collect()]
    previous = ranged_snapshot_paths(spark, root, before=batch)
    old_paths = [previous[k] for k in touched if k in previous] if keep_old else []
    if old_paths:
        updates = spark.read.parquet(*old_paths).unionByName(updates, allowMissingColumns=True)
    # Static overwrite: the batch folder is replaced as a whole.
    (merge(updates).withColumn(RANGE_COL, range_of)
     .repartition(RANGE_COL, F.pmod(F.xxhash64(spread_by), F.lit(FILES_PER_RANGE)))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(RANGE_COL).parquet(f"{root}/{SNAPSHOT_PREFIX}{batch}"))
    owners = {k: int(path.split(f"/{SNAPSHOT_PREFIX}")[-1].split("/")[0]) for k, path in previous.items() if k not in touched}
    owners |= dict.fromkeys(_written_ranges(spark, f"{root}/{SNAPSHOT_PREFIX}{batch}"), batch)
    (spark.createDataFrame(list(owners.items()), f"{RANGE_COL} long, owner long").coalesce(1)
          .write.mode("overwrite").parquet(f"{root}/manifest/{SNAPSHOT_PREFIX}{batch}"))


def read_ranged_current(spark: SparkSession, root: str) -> DataFrame:
    """The current table: every range's newest complete rows."""
    paths = ranged_snapshot_paths(spark, root)
    if not paths:
        raise FileNotFoundError(f"no complete batch under {root}")
    return spark.read.parquet(*paths.values())


def upsert_ranged_current(updates: DataFrame, root: str, id_col: str, batch: int,
                          ts_col: str = "ingested_at", width: int = 1_000_000) -> None:
    """Merge ``updates`` into the range-split current table under ``root``
    as batch number ``batch``, rewriting only the id ranges it touches.

    Of each id the row loaded last is kept.
    """
    rewrite_ranges(updates, root, batch, _range_index(id_col, width), id_col,
                   lambda rows: current_versions(rows, id_col, ts_col))
