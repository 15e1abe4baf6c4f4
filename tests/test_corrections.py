"""Streams that take results back: the rows of made-up records arrive in any
order, in several batches and with a restart, and must end at what the SQL says."""
import random
from datetime import datetime, timedelta

import duckdb

from personyear.plans import duckdb_sql as sql
from personyear.streaming import corrections

T0 = datetime(2013, 1, 1)
PEOPLE = ["A", "B", "C", None]


def made_up_tables(seed):
    """Records with up to four versions, copies, and keys sent again."""
    rng = random.Random(seed)
    when = lambda: T0 + timedelta(days=rng.randint(0, 1800), hours=rng.choice([0, 0, 9]))
    later = lambda t, days: None if rng.random() < 0.3 else t + timedelta(days=rng.randint(-2, days))
    text = lambda t: rng.choice(["NA", "31/02/2015", None]) if t is None else t.strftime("%d/%m/%Y")
    rows = {"victim_reports": [], "homeless_support": [], "jj_admissions": [], "school_suspensions": []}
    for name, out in rows.items():
        for n in range(1, 13):
            for _ in range(rng.randint(1, 4)):
                loaded, start, who = when(), when(), rng.choice(PEOPLE)
                if name == "victim_reports":
                    row = (n, who, start, rng.choice(["Domestic Violence-No Offence"] * 3 + ["Other", None]), loaded)
                elif name == "homeless_support":
                    row = (n, who, start, later(start, 700), loaded)
                elif name == "jj_admissions":
                    start = None if rng.random() < 0.1 else start
                    row = (n, who, rng.choice(["N", "S"]), start, start and later(start, 200), loaded)
                else:
                    row = (n, who, text(start), text(later(start, 19)), loaded)
                out += [row] * rng.choice([1, 1, 2])
    again = {f"{t}_rekeyed": [(rng.randint(1, 15), rng.choice(PEOPLE), when()) for _ in range(8)] for t in rows}
    return rows | again


SCHEMAS = {
    "victim_reports": "report_id long, ppn string, Event_Reported_date timestamp_ntz, Incident_Category string, ingested_at timestamp_ntz",
    "homeless_support": "support_period_id long, ppn string, Initial_SP_Start timestamp_ntz, Latest_SP_Finished timestamp_ntz, ingested_at timestamp_ntz",
    "jj_admissions": "admission_id long, PPN string, centre_code string, AdmissionDate timestamp_ntz, DischargeDate timestamp_ntz, ingested_at timestamp_ntz",
    "school_suspensions": "suspension_id long, ppn string, SUSPENSION_FROM_DATE string, SUSPENSION_TO_DATE string, ingested_at timestamp_ntz",
}
SCHEMAS |= {f"{t}_rekeyed": f"{s.split()[0]} long, ppn string, ingested_at timestamp_ntz" for t, s in list(SCHEMAS.items())}


def deliver(spark, folder, tables, part, parts):
    for name, rows in tables.items():
        spark.createDataFrame(rows[part::parts], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def expected(folder, statement, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    return sorted(map(str, con.execute(statement).fetchall()))


def test_outcomes_follow_corrections_and_new_keys(spark, workdir):
    tables = made_up_tables(1)
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    for part in range(2):  # the job is stopped and started again between deliveries
        deliver(spark, workdir, tables, part, 2)
        got = corrections.all_outcomes_corrected_stream(spark, workdir)
        assert sorted(str(tuple(r)) for r in got.collect()) == expected(workdir, sql.ALL_OUTCOMES_CORRECTED, tables)


def test_a_batch_is_shuffled_only_to_merge_and_to_write_it(spark, workdir, monkeypatch):
    deliver(spark, workdir, made_up_tables(2), 0, 1)
    monkeypatch.setattr(corrections, "stream_source", lambda spark, folder, name, files: spark.read.parquet(f"{folder}/{name}.parquet"))
    plans, kept = [], []

    def look(updates, root, *rest):
        plans.append(updates._jdf.queryExecution().executedPlan().toString())
        kept.append(updates.is_cached)
        rewrite_ranges(updates, root, *rest)

    rewrite_ranges = corrections.rewrite_ranges
    monkeypatch.setattr(corrections, "rewrite_ranges", look)
    corrections.correct_outcomes(workdir)(corrections._record_stream(spark, workdir, None), 0)
    records, changes = plans
    assert "Exchange" not in records
    # The batch is gone through once for what came and once per outcome; the records it changed are read once.
    assert records.count("InMemoryTableScan") == 5
    assert changes.count("FileScan parquet") == 1 and kept[1]


def test_a_key_sent_without_a_person_takes_the_years_away(spark, workdir, monkeypatch):
    monkeypatch.setattr(corrections, "stream_source", lambda spark, folder, name, files: spark.read.parquet(f"{folder}/{name}.parquet"))
    day, empty = timedelta(days=1), {t: [] for t in SCHEMAS}
    report = lambda n, who, loaded: (n, who, T0, "Domestic Violence-No Offence", loaded)
    first = {"victim_reports": [report(1, "A", T0), report(1, "A", T0), report(2, "B", T0), report(3, None, T0)]}
    later = {"victim_reports_rekeyed": [(1, None, T0 + day), (3, "C", T0), (9, "D", T0)]}  # 9 has no report
    work_in = corrections.correct_outcomes(f"{workdir}/out")
    for number, rows in enumerate((first, later, {})):
        deliver(spark, f"{workdir}/{number}", empty | rows, 0, 1)
        for _ in range(2):  # each batch is replayed
            work_in(corrections._record_stream(spark, f"{workdir}/{number}", None), number)
    got = corrections.read_ranged_current(spark, f"{workdir}/out/outcomes").select("ppn", "fy_start", "dv", "hs", "jj", "sus")
    assert sorted(map(tuple, got.collect())) == [("B", 2012, 1, 0, 0, 0), ("C", 2012, 1, 0, 0, 0)]


def test_alerts_rise_clear_and_are_withdrawn(spark, workdir):
    tables = {"jj_admissions": made_up_tables(3)["jj_admissions"]}
    random.Random(3).shuffle(tables["jj_admissions"])
    for part in range(2):
        deliver(spark, workdir, tables, part, 2)
        got = corrections.custody_overdue_alerts_stream(spark, workdir, max_files_per_trigger=1)
        assert sorted(str(tuple(r)) for r in got.collect()) == expected(workdir, sql.CUSTODY_OVERDUE_ALERTS, tables)


def test_alert_needs_no_further_row_of_its_admission(spark, workdir):
    day = timedelta(days=1)
    first = [(1, "A", "N", T0, None, T0 + day)]
    deliver(spark, workdir, {"jj_admissions": first}, 0, 1)
    assert corrections.custody_overdue_alerts_stream(spark, workdir).count() == 0
    deliver(spark, workdir, {"jj_admissions": [(9_000_000, "B", "S", T0, T0 + day, T0 + 91 * day)]}, 0, 1)
    alert = corrections.custody_overdue_alerts_stream(spark, workdir).collect()
    assert [tuple(r) for r in alert] == [(1, T0 + 90 * day, None, "A", "N")]
    deliver(spark, workdir, {"jj_admissions": [(1, "A", "N", T0, T0 + 5 * day, T0 + 6 * day)]}, 0, 1)  # a discharge known in time
    assert corrections.custody_overdue_alerts_stream(spark, workdir).count() == 0


def test_a_replayed_batch_changes_nothing(spark, workdir):
    rows = [(n, "A", "N", T0, None, T0 + timedelta(days=100 * n)) for n in (1, 2, 3)]
    batches = [spark.createDataFrame([r], SCHEMAS["jj_admissions"]) for r in rows]
    watch = corrections.watch_admissions(workdir)
    for number in (0, 1, 1, 2, 2):
        watch(batches[number], number)
    assert corrections.read_alerts(spark, workdir).count() == 3
