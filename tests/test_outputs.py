"""The files and tables the jobs publish besides their result."""
import os

import duckdb

from personyear.plans import indicator_jobs, records
from personyear.plans.outcomes import HOMELESSNESS, JUVENILE_JUSTICE, SCHOOL_SUSPENSION
from personyear.session import scoped_dir

from datapaths import data_dir


def test_indicator_runs_publish_file_and_quarantine(spark, workdir):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    expected = {
        HOMELESSNESS: con.execute(
            f"SELECT count(*) FROM read_parquet('{folder}/homeless_support.parquet') "
            "WHERE Initial_SP_Start IS NULL OR Latest_SP_Finished IS NULL").fetchone()[0],
        JUVENILE_JUSTICE: con.execute(
            f"SELECT count(*) FROM read_parquet('{folder}/jj_admissions.parquet') "
            "WHERE AdmissionDate IS NULL").fetchone()[0],
    }
    for outcome in (HOMELESSNESS, JUVENILE_JUSTICE, SCHOOL_SUSPENSION):
        run = indicator_jobs.run_indicator(spark, folder, outcome, out_dir=workdir)
        assert os.path.isdir(run.path)
        assert os.path.basename(run.path).startswith(outcome.file_stem)
        assert run.quarantine_count == spark.read.parquet(run.quarantine_path).count()
        if outcome in expected:
            assert run.quarantine_count == expected[outcome]
        reasons = {r["reason"] for r in spark.read.parquet(run.quarantine_path).collect()}
        assert all(r.split(" ", 1)[1] in (outcome.extract.start_col, outcome.extract.end_col)
                   for r in reasons)


def test_validation_splits_versions_into_clean_and_failed(spark):
    folder = data_dir("odd")
    failures = records.victim_reports_validate(spark, folder)
    clean = spark.read.parquet(f"{scoped_dir(spark, 'victim_reports_validate', folder)}/clean")
    versions = spark.read.parquet(f"{folder}/victim_reports.parquet").dropDuplicates(
        ["report_id", "ingested_at"])
    failed = failures.select("report_id", "ingested_at").distinct()
    assert clean.count() + failed.count() == versions.count()
    assert clean.join(failed, ["report_id", "ingested_at"]).count() == 0


def test_date_parse_quarantine_names_the_column(spark):
    folder = data_dir("odd")
    parsed = records.school_suspension_dates_parse(spark, folder)
    held = spark.read.parquet(f"{scoped_dir(spark, 'school_suspension_dates', folder)}/quarantine")
    invalid = parsed.filter("from_status = 'invalid' OR to_status = 'invalid'").count()
    assert held.select("suspension_id", "ingested_at").distinct().count() == invalid
    assert {r[0] for r in held.select("invalid_column").distinct().collect()} <= {
        "SUSPENSION_FROM_DATE", "SUSPENSION_TO_DATE"}


def test_validation_rules_on_edge_values(spark):
    from datetime import datetime
    from personyear.plans.records import validation_failures
    t = datetime(2020, 1, 1)
    # Made-up report versions, one per edge case.
    rows = [
        (1, "000123456789", datetime(2015, 1, 1), "Theft", t),        # clean
        (2, "   ", datetime(2015, 1, 1), "Theft", t),            # blank key
        (3, "12345", datetime(2015, 1, 1), "Theft", t),               # short key
        (4, "000123456789", datetime(1989, 12, 31), "Theft", t),      # too early
        (5, "000123456789", datetime(2020, 1, 2), "Theft", t),        # after load
        (6, "000123456789", None, "\t", t),                           # no date, blank category
        (7, None, datetime(2015, 1, 1), None, t),                     # null key and category
        (8, "٠١٢٣٤٥٦٧٨٩٠١", datetime(2015, 1, 1), "Theft", t),        # non-ASCII digits
    ]
    df = spark.createDataFrame(rows, "report_id long, ppn string, Event_Reported_date timestamp_ntz, "
                                     "Incident_Category string, ingested_at timestamp_ntz")
    got = {}
    for r in validation_failures(df).collect():
        got.setdefault(r["report_id"], set()).add(r["rule"])
    assert got == {2: {"null_person"}, 3: {"ppn_format"}, 4: {"date_out_of_range"},
                   5: {"date_out_of_range"}, 6: {"null_date", "null_category"},
                   7: {"null_person", "null_category"}, 8: {"ppn_format"}}
