"""Record versions: extracts re-send rows and send corrected versions.

A record is identified by its id column; a *version* is a distinct
(id, ingested_at) pair, and rows equal in both are identical copies.  The
*current* version of a record is its row with the greatest ``ingested_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INGESTED_AT = "ingested_at"


def current_versions(df: DataFrame, id_col: str, ts_col: str = INGESTED_AT) -> DataFrame:
    """One row per id: the latest-loaded version, every column unchanged.

    ``row_number() = 1`` over (id ordered by load time) is planned with a
    partial ``WindowGroupLimit`` before the shuffle, so each map task sends
    at most one row per id it holds; ids are near-unique, so no partition
    is skewed.  Rows tied on (id, ingested_at) are copies, so which one is
    kept does not matter.
    """
    w = Window.partitionBy(id_col).orderBy(F.col(ts_col).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def distinct_versions(df: DataFrame, id_col: str, ts_col: str = INGESTED_AT) -> DataFrame:
    """One row per (id, ingested_at) pair (drops exact re-sent copies)."""
    return df.dropDuplicates([id_col, ts_col])


def version_changes(df: DataFrame, id_col: str, table_name: str,
                    ts_col: str = INGESTED_AT) -> DataFrame:
    """Records with two or more versions, with what changed between them.

    Versions are distinct (id, ingested_at) rows.  A column changed when its
    values are not all equal across the versions (two nulls are equal).

    Values are compared by 64-bit hash, so one narrow shuffle by id carries
    a number per column, whatever the length of the texts.
    """
    value_cols = sorted(c for c in df.columns if c not in (id_col, ts_col))
    hashed = df.select(F.col(id_col).alias("_id"), F.col(ts_col).alias("_loaded"),
                       *[F.xxhash64(c).alias(c) for c in value_cols]).repartition("_id")
    versions = hashed.groupBy("_id", "_loaded").agg(
        *[f(c).alias(f"{c}__{end}") for c in value_cols for end, f in (("lo", F.min), ("hi", F.max))])
    per_record = versions.groupBy("_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min("_loaded").alias("first_loaded"), F.max("_loaded").alias("last_loaded"),
        *[(F.min(f"{c}__lo") != F.max(f"{c}__hi")).alias(c) for c in value_cols]).where("n_versions >= 2")
    changed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in value_cols]))
    return per_record.select(
        F.lit(table_name).alias("table_name"), F.col("_id").cast("long").alias("record_id"),
        "n_versions", "first_loaded", "last_loaded", changed.cast("array<string>").alias("changed"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
