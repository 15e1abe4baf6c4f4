"""Streaming jobs over an extract that arrives file by file, with restarts."""
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from personyear.streaming import jobs as streams

DV = "Domestic Violence-No Offence"
SCHEMA = ("report_id long, ppn string, Event_Reported_date timestamp_ntz, "
          "Incident_Category string, premises_type string, narrative string, "
          "ingested_at timestamp_ntz")
T0 = datetime(2016, 1, 1)


def deliver(spark, folder, rows, part):
    """Drop one more file of made-up victim report rows into the extract."""
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    df.write.mode("append").parquet(os.path.join(folder, "victim_reports.parquet"))


def test_current_table_survives_restarts_and_late_versions(spark, workdir):
    newer = (1, "A", T0, DV, None, None, T0 + timedelta(days=10))
    older = (1, "A", T0, "Other", None, None, T0 + timedelta(days=1))
    deliver(spark, workdir, [newer, (2, "B", T0, DV, None, None, T0)], 0)
    first = {r["report_id"]: r["ingested_at"]
             for r in streams.victim_reports_stream_current(spark, workdir).collect()}
    assert first == {1: newer[-1], 2: T0}
    # After a restart: an older version of report 1, a copy of report 2, a new report 3.
    deliver(spark, workdir, [older, (2, "B", T0, DV, None, None, T0),
                             (3, None, None, None, None, None, T0)], 1)
    cur = {r["report_id"]: (r["Incident_Category"], r["ingested_at"])
           for r in streams.victim_reports_stream_current(spark, workdir).collect()}
    assert cur == {1: (DV, newer[-1]), 2: (DV, T0), 3: (None, T0)}
    again = streams.victim_reports_stream_current(spark, workdir).count()
    assert again == 3


def test_indicator_stream_counts_very_late_rows_once(spark, workdir):
    deliver(spark, workdir, [(1, "A", datetime(2012, 3, 1), DV, None, None, datetime(2012, 3, 2)),
                             (2, None, datetime(2013, 8, 1), DV, None, None, datetime(2013, 8, 2))], 0)
    a = streams.domestic_violence_indicator_stream(spark, workdir)
    assert a.count() == 2
    # Years later: a report from 2010 for A, and repeats of pairs already flagged.
    deliver(spark, workdir, [(3, "A", datetime(2010, 9, 1), DV, None, None, datetime(2019, 1, 1)),
                             (4, "A", datetime(2012, 5, 1), DV, None, None, datetime(2019, 1, 1)),
                             (5, None, datetime(2014, 1, 1), DV, None, None, datetime(2019, 1, 1))], 1)
    b = streams.domestic_violence_indicator_stream(spark, workdir)
    got = sorted((r["ppn"] or "", r["DV_1011"], r["DV_1112"], r["DV_1314"]) for r in b.collect())
    assert got == [("", 0, 0, 1), ("A", 0, 1, 0), ("A", 1, 0, 0)]


def test_current_table_rewrites_only_touched_ranges(spark, workdir):
    from personyear.sources.writers import ranged_snapshot_paths
    t = T0
    deliver(spark, workdir, [(i, "P", t, DV, None, None, t) for i in (1, 2, 11, 21)], 0)
    streams.victim_reports_stream_current(spark, workdir, range_width=10)
    root = next(p for p in _tables(workdir))
    first = ranged_snapshot_paths(spark, root)
    assert sorted(first) == [0, 1, 2]
    # A correction in range 1 only: ranges 0 and 2 keep their first folders.
    deliver(spark, workdir, [(11, "Q", t, DV, None, None, t + timedelta(days=1))], 1)
    cur = {r["report_id"]: r["ppn"]
           for r in streams.victim_reports_stream_current(spark, workdir, range_width=10).collect()}
    assert cur == {1: "P", 2: "P", 11: "Q", 21: "P"}
    second = ranged_snapshot_paths(spark, root)
    assert second[0] == first[0] and second[2] == first[2] and second[1] != first[1]


def test_upsert_bounds_files_and_replays(spark, workdir):
    """Files per range don't grow with tasks; a replayed batch changes nothing."""
    import glob
    from personyear.sources.writers import FILES_PER_RANGE, read_ranged_current, upsert_ranged_current
    df = spark.range(4000).select(F.col("id").alias("report_id"), F.lit(T0).alias("ingested_at")).repartition(16)
    for batch in (0, 1, 1):
        upsert_ranged_current(df, workdir, "report_id", batch, width=1000)
        assert read_ranged_current(spark, workdir).count() == 4000
        assert len(glob.glob(f"{workdir}/batch={batch}/range=2/*.parquet")) <= FILES_PER_RANGE


def test_load_volumes_survive_restarts_and_repeats(spark, workdir):
    from datapaths import data_dir
    from personyear.sources.tables import EXTRACTS
    want = {}
    for again in (False, True):  # the second delivery repeats every row of the first
        for ex in EXTRACTS.values():
            df = spark.read.parquet(os.path.join(data_dir("odd"), f"{ex.name}.parquet"))
            df.write.mode("append").parquet(os.path.join(workdir, f"{ex.name}.parquet"))
            for day, n, versions in df.groupBy(F.to_date(ex.ingested_col)).agg(
                    F.count("*"), F.count_distinct(F.struct(ex.id_col, ex.ingested_col))).collect():
                want[ex.name, day] = (n * (1 + again), versions)
        for _ in range(2):
            got = streams.load_volume_by_day_stream(spark, workdir).collect()
            assert len(got) == len(want) and {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def _tables(workdir):
    """The stream's table folder under the test session's output folder."""
    import glob
    from pyspark.sql import SparkSession
    from personyear.session import scoped_dir
    spark = SparkSession.getActiveSession()
    from personyear.sources.tables import delivery
    source = delivery(spark, workdir, "victim_reports")
    return glob.glob(f"{scoped_dir(spark, 'victim_reports_stream_current_manifest', source)}/table")


def test_continuing_trigger_keeps_running(spark, workdir):
    deliver(spark, workdir, [(1, "A", datetime(2012, 3, 1), DV, None, None, datetime(2012, 3, 2))], 0)
    out = streams.domestic_violence_indicator_stream(spark, workdir,
                                                     trigger={"processingTime": "1 second"})
    try:
        assert out.count() == 1
        assert any(q.isActive for q in spark.streams.active)
    finally:
        for q in spark.streams.active:
            q.stop()


def test_streams_notice_a_replaced_file(spark, workdir):
    """A delivery that replaces its single file is read; an unchanged one
    isn't read twice."""
    import os
    import shutil
    from datapaths import data_dir
    from personyear.plans.indicator_jobs import domestic_violence_indicator
    from personyear.streaming import jobs
    rows = lambda df: sorted(map(str, df.collect()))
    for scale in ("sf0.001", "odd"):
        new = os.path.join(workdir, "new.parquet")
        shutil.copyfile(os.path.join(data_dir(scale), "victim_reports.parquet"), new)
        os.replace(new, os.path.join(workdir, "victim_reports.parquet"))
        want = rows(domestic_violence_indicator(spark, workdir))
        for _ in range(2):
            assert rows(jobs.domestic_violence_indicator_stream(spark, workdir)) == want
        ids = spark.read.parquet(f"{workdir}/victim_reports.parquet").select("report_id").distinct().count()
        assert jobs.victim_reports_stream_current(spark, workdir).count() == ids
