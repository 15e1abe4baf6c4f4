"""Distributed operators checked against brute force on small made-up rows."""
import random
from datetime import date, datetime, timedelta

from personyear.operators.intervals import (covered_dates, covered_days_per_fy, monthly_masks,
                                            shared_days)
from personyear.operators.timeline import count_in_trailing_window, next_point_after
from personyear.operators.versions import current_versions, version_changes


def fy(d):
    return d.year - (1 if d.month < 7 else 0)


def random_intervals(n, seed, key_count=4, span_days=1500, max_len=400):
    rnd = random.Random(seed)
    base = date(2014, 1, 1)
    rows = []
    for i in range(n):
        s = base + timedelta(days=rnd.randrange(span_days))
        e = s + timedelta(days=rnd.choice([0, 0, 1, rnd.randrange(max_len)]))
        rows.append((f"k{rnd.randrange(key_count)}", i, s, e))
    return rows


def test_covered_days_match_day_expansion(spark):
    rows = random_intervals(300, 1)
    df = spark.createDataFrame(rows, "k string, id int, s date, e date")
    got = {(r[0], r[1]): r[2] for r in covered_days_per_fy(df, ["k"], "s", "e").collect()}
    days = {}
    for k, _, s, e in rows:
        d = s
        while d <= e:
            days.setdefault((k, fy(d)), set()).add(d)
            d += timedelta(days=1)
    assert got == {key: len(v) for key, v in days.items()}
    dates = {(r[0], r[1]) for r in covered_dates(monthly_masks(df, ["k"], "s", "e"), ["k"]).collect()}
    assert dates == {(k, d) for (k, _), v in days.items() for d in v}


def test_shared_days_match_pairwise(spark):
    left = random_intervals(120, 2)
    right = random_intervals(120, 3)
    ldf = spark.createDataFrame(left, "k string, lid int, s date, e date")
    rdf = spark.createDataFrame(right, "k string, rid int, s date, e date")
    got = {(r["lid"], r["rid"]): r["shared_days"]
           for r in shared_days(ldf, rdf, "k", ("s", "e"), ("s", "e"), ["lid"], ["rid"]).collect()}
    want = {}
    for k1, a, s1, e1 in left:
        for k2, b, s2, e2 in right:
            lo, hi = max(s1, s2), min(e1, e2)
            if k1 == k2 and lo <= hi:
                want[(a, b)] = (hi - lo).days + 1
    assert got == want


def test_next_point_after_matches_scan(spark):
    rnd = random.Random(4)
    t0 = datetime(2012, 1, 1)
    pts = [(f"k{rnd.randrange(3)}", t0 + timedelta(hours=rnd.randrange(40000))) for _ in range(200)]
    qs = [(i, f"k{rnd.randrange(4)}", t0 + timedelta(hours=rnd.randrange(40000))) for i in range(150)]
    qs.append((999, pts[0][0], pts[0][1]))  # a query at a point's exact time
    q = spark.createDataFrame(qs, "qid int, k string, t timestamp_ntz")
    p = spark.createDataFrame(pts, "k string, pt timestamp_ntz")
    got = {r["qid"]: r["next_ts"] for r in next_point_after(q, p, "k", "t", "pt", bucket_days=60).collect()}
    for qid, k, t in qs:
        later = [pt for pk, pt in pts if pk == k and pt > t]
        assert got[qid] == (min(later) if later else None)


def test_trailing_window_count_matches_scan(spark):
    rnd = random.Random(5)
    t0 = datetime(2015, 1, 1)
    rows = [(i, f"k{rnd.randrange(3)}", t0 + timedelta(hours=rnd.randrange(30000))) for i in range(250)]
    rows.append((900, rows[0][1], rows[0][2]))                         # same instant
    rows.append((901, rows[0][1], rows[0][2] - timedelta(days=365)))  # exactly 365 days earlier
    df = spark.createDataFrame(rows, "id int, k string, t timestamp_ntz")
    got = {r["id"]: r["n"] for r in count_in_trailing_window(df, "k", "t", 365, "id", "n").collect()}
    wider = df.withColumn("extra", df["id"] * 2)
    carried = {r["id"]: (r["n"], r["extra"], r["t"])
               for r in count_in_trailing_window(wider, "k", "t", 365, "id", "n").collect()}
    for i, k, t in rows:
        want = sum(1 for j, k2, t2 in rows if k2 == k and j != i and t - timedelta(days=365) <= t2 < t)
        assert got[i] == want, i
        assert carried[i] == (want, i * 2, t)


def test_current_versions_and_changes(spark):
    t = datetime(2020, 1, 1)
    rows = [(1, "a", None, t), (1, "a", None, t), (1, "b", None, t + timedelta(days=2)),
            (2, "x", 5, t), (3, None, 1, t), (3, None, 2, t + timedelta(days=1))]
    df = spark.createDataFrame(rows, "id long, v string, w int, ingested_at timestamp_ntz")
    cur = {r["id"]: (r["v"], r["w"]) for r in current_versions(df, "id").collect()}
    assert cur == {1: ("b", None), 2: ("x", 5), 3: (None, 2)}
    ch = {r["record_id"]: (r["n_versions"], list(r["changed"]))
          for r in version_changes(df, "id", "t").collect()}
    assert ch == {1: (2, ["v"]), 3: (2, ["w"])}


def test_run_starts_match_scan(spark):
    from personyear.operators.intervals import run_starts
    rows = random_intervals(200, 6, key_count=3, max_len=60)
    df = spark.createDataFrame(rows, "k string, id int, s date, e date")
    got = {(r[0], r[1]) for r in run_starts(monthly_masks(df, ["k"], "s", "e"), ["k"]).collect()}
    covered = set()
    for k, _, s, e in rows:
        d = s
        while d <= e:
            covered.add((k, d))
            d += timedelta(days=1)
    assert got == {(k, d) for k, d in covered if (k, d - timedelta(days=1)) not in covered}


def test_last_point_at_or_before_matches_scan(spark):
    from personyear.operators.timeline import last_point_at_or_before
    rnd = random.Random(7)
    t0 = datetime(2012, 1, 1)
    pts = [(f"k{rnd.randrange(3)}", t0 + timedelta(hours=rnd.randrange(40000))) for _ in range(200)]
    qs = [(i, f"k{rnd.randrange(4)}", t0 + timedelta(hours=rnd.randrange(40000))) for i in range(150)]
    qs.append((999, pts[0][0], pts[0][1]))  # a query at a point's exact time
    q = spark.createDataFrame(qs, "qid int, k string, t timestamp_ntz")
    p = spark.createDataFrame(pts, "k string, pt timestamp_ntz")
    got = {r["qid"]: r["last_ts"]
           for r in last_point_at_or_before(q, p, "k", "t", "pt", bucket_days=60).collect()}
    for qid, k, t in qs:
        earlier = [pt for pk, pt in pts if pk == k and pt <= t]
        assert got[qid] == (max(earlier) if earlier else None)


def test_current_table_merge_never_rolls_back(spark, workdir):
    from personyear.sources.writers import publish_current_table
    t = datetime(2020, 1, 1)
    schema = "id long, v string, ingested_at timestamp_ntz"
    root = f"{workdir}/current"
    publish_current_table(spark.createDataFrame([(1, "new", t + timedelta(days=5)), (2, "x", t)], schema),
                          root, "id")
    merged = publish_current_table(spark.createDataFrame([(1, "old", t), (3, "y", t)], schema), root, "id")
    assert {r["id"]: r["v"] for r in merged.collect()} == {1: "new", 2: "x", 3: "y"}
    replaced = publish_current_table(spark.createDataFrame([(1, "old", t)], schema), root, "id",
                                     merge=False)
    assert {r["id"]: r["v"] for r in replaced.collect()} == {1: "old"}


def test_count_points_before_matches_scan(spark):
    from personyear.operators.timeline import count_points_before
    rnd = random.Random(8)
    t0 = datetime(2016, 1, 1)
    pts = [(f"k{rnd.randrange(2)}", t0 + timedelta(minutes=rnd.randrange(20000))) for _ in range(300)]
    qs = [(i, f"k{rnd.randrange(3)}", t0 + timedelta(minutes=rnd.randrange(20000))) for i in range(100)]
    qs.append((999, pts[0][0], pts[0][1]))  # a query at a point's exact time
    q = spark.createDataFrame(qs, "qid int, k string, t timestamp_ntz")
    p = spark.createDataFrame(pts, "k string, pt timestamp_ntz")
    got = {r["qid"]: r["n_before"] for r in count_points_before(q, p, "k", "t", "pt").collect()}
    for qid, k, t in qs:
        assert got[qid] == sum(1 for pk, pt in pts if pk == k and pt < t), qid
