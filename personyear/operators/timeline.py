"""Per-person ordered questions: what came next, how many came before.

Windows partitioned by person alone would put all of a heavy person key
(a placeholder key can hold a large share of the rows) into one task.  The
operators here partition by (person, day) instead, and bridge days with a
summary table holding one row per person and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp or date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            c.cast("timestamp_ntz"))


def time_bucket(c: Column | str, days: int) -> Column:
    """Index of the ``days``-wide bucket holding a timestamp."""
    return F.floor(_micros(c) / F.lit(days * MICROS_PER_DAY)).cast("long")


def _nearest_point(queries: DataFrame, points: DataFrame, key: str, query_ts: str,
                   point_ts: str, out_col: str, bucket_days: int, forward: bool) -> DataFrame:
    q = queries.withColumn("_b", time_bucket(query_ts, bucket_days)) \
               .withColumn("_ts", F.col(query_ts).cast("timestamp_ntz")) \
               .withColumn("_kind", F.lit(1))
    p = points.select(F.col(key), F.col(point_ts).cast("timestamp_ntz").alias("_ts"),
                      time_bucket(point_ts, bucket_days).alias("_b"), F.lit(0).alias("_kind"))

    # Query rows carry their own columns through the window; point rows
    # fill them with nulls.  Looking forward the rows run in descending
    # time with a query before the points of its instant (so only strictly
    # later points precede it); looking back they run in ascending time
    # with the points of an instant before its queries (so points at the
    # query's instant count).
    rows = q.unionByName(p, allowMissingColumns=True)
    if forward:
        order = [F.col("_ts").desc(), F.col("_kind").desc()]
        pick, bucket_order = F.min, F.col("_b").desc()
    else:
        order = [F.col("_ts").asc(), F.col("_kind").asc()]
        pick, bucket_order = F.max, F.col("_b").asc()
    w = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = (rows.withColumn("_local", pick(F.when(F.col("_kind") == 0, F.col("_ts"))).over(w))
                 .filter(F.col("_kind") == 1))

    # One row per (key, bucket) holding the bucket's extreme point; a
    # running extreme over the key's buckets supplies points from other
    # buckets.  Per key this table has one row per bucket, not per row.
    bucket_edge = p.groupBy(key, "_b").agg(pick("_ts").alias("_edge"))
    buckets = (bucket_edge.unionByName(
        q.select(key, "_b").distinct().withColumn("_edge", F.lit(None).cast("timestamp_ntz")))
        .groupBy(key, "_b").agg(pick("_edge").alias("_edge")))
    wb = Window.partitionBy(key).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    other = buckets.withColumn("_other", pick("_edge").over(wb)).select(key, "_b", "_other")

    return (local.join(other, [key, "_b"], "left")
                 .withColumn(out_col, F.coalesce(F.col("_local"), F.col("_other")))
                 .drop("_b", "_ts", "_kind", "_local", "_other"))


def next_point_after(queries: DataFrame, points: DataFrame, key: str,
                     query_ts: str, point_ts: str, out_col: str = "next_ts",
                     bucket_days: int = 1) -> DataFrame:
    """For each query row, the earliest point of the same key strictly
    after the query's time (null if none).  Query columns are kept.

    Within a (key, bucket) a running minimum finds the next point in the
    same bucket; a per-(key, bucket) minimum table - one row per bucket a
    key has points or queries in, so at most one per day with the default
    one-day buckets - supplies the next point from any later bucket.  No
    partition holds more than one bucket of a key's rows.
    """
    return _nearest_point(queries, points, key, query_ts, point_ts, out_col, bucket_days,
                          forward=True)


def last_point_at_or_before(queries: DataFrame, points: DataFrame, key: str,
                            query_ts: str, point_ts: str, out_col: str = "last_ts",
                            bucket_days: int = 1) -> DataFrame:
    """For each query row, the latest point of the same key at or before
    the query's time (null if none); the mirror of :func:`next_point_after`."""
    return _nearest_point(queries, points, key, query_ts, point_ts, out_col, bucket_days,
                          forward=False)


def count_points_before(queries: DataFrame, points: DataFrame, key: str, query_ts: str,
                        point_ts: str, out_col: str = "n_before") -> DataFrame:
    """For each query row, how many points of the same key lie strictly
    before the query's time.  Query columns are kept.

    The count is the points on earlier days - a running sum over a table
    with one row per (key, day), so a key contributes at most one row per
    calendar day - plus the points earlier the same day, from a window over
    one (key, day).  No partition holds more than a day of one key's rows.
    """
    q = (queries.withColumn("_x", F.col(query_ts).cast("timestamp_ntz"))
                .withColumn("_d", F.to_date("_x")).withColumn("_kind", F.lit(0)))
    p = points.select(F.col(key), F.col(point_ts).cast("timestamp_ntz").alias("_x"),
                      F.to_date(F.col(point_ts)).alias("_d"), F.lit(1).alias("_kind"))
    # At equal time a query sorts before the points, so only strictly
    # earlier points precede it.
    day = (Window.partitionBy(key, "_d").orderBy("_x", "_kind")
           .rowsBetween(Window.unboundedPreceding, -1))
    same_day = (q.unionByName(p, allowMissingColumns=True)
                 .withColumn("_same", F.coalesce(F.sum("_kind").over(day), F.lit(0)))
                 .filter(F.col("_kind") == 0))
    per_day = (p.groupBy(key, "_d").agg(F.count(F.lit(1)).alias("_n"))
                .unionByName(q.select(key, "_d").distinct().withColumn("_n", F.lit(0).cast("long")))
                .groupBy(key, "_d").agg(F.sum("_n").alias("_n")))
    earlier = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (same_day.join(before_day.select(key, "_d", "_earlier"), [key, "_d"], "left")
                    .withColumn(out_col, (F.col("_earlier") + F.col("_same")).cast("long"))
                    .drop("_x", "_d", "_kind", "_same", "_earlier"))


def count_in_trailing_window(df: DataFrame, key: str, ts: str, days: int, row_id: str,
                             out_col: str = "prior_count") -> DataFrame:
    """For each row (unique ``row_id``), how many other rows of the same key
    fall in ``[ts - days, ts)``; rows at the very same instant do not count
    each other.

    Computed as the difference of two counts of earlier rows - before
    ``ts`` and before ``ts - days`` - each from :func:`count_points_before`,
    so a key with a large share of the rows is never gathered into one task.
    """
    t = F.col(ts).cast("timestamp_ntz")
    points = df.select(F.col(key), t.alias("_t"))
    queries = (df.select(key, row_id, t.alias("_qt"), F.lit(1).alias("_sign"))
                 .unionByName(df.select(key, row_id,
                                        (t - F.expr(f"INTERVAL {int(days)} DAYS")).alias("_qt"),
                                        F.lit(-1).alias("_sign"))))
    counted = count_points_before(queries, points, key, "_qt", "_t", out_col="_n")
    per_row = counted.groupBy(row_id, key).agg(
        F.sum(F.col("_sign") * F.col("_n")).cast("long").alias(out_col),
        F.max(F.when(F.col("_sign") == 1, F.col("_qt"))).alias("_own"))
    if set(df.columns) <= {key, row_id, ts}:
        # Nothing else to carry: the row's own time came through the count.
        return per_row.select(*[F.col("_own").alias(ts) if c == ts else F.col(c)
                                for c in df.columns], out_col)
    return df.join(per_row.drop(key, "_own"), row_id)
