"""CSV extracts: selection by header, null tokens, text kept as is, date
formats chosen per column, and the indicator file round trip."""
import os

import pytest
from pyspark.sql import functions as F

from personyear.plans.csv_jobs import domestic_violence_indicator_from_csv, load_victim_reports_csv
from personyear.sources.csv_io import MissingColumnError, parse_timestamp_columns, read_csv_columns

DV = "Domestic Violence-No Offence"


def write(workdir, text, name="in.csv"):
    path = os.path.join(workdir, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_columns_by_name_and_text_unchanged(spark, workdir):
    # Made-up rows for the test, with extra and reordered columns.
    path = write(workdir,
                 'extra,Incident_Category,ppn,Event_Reported_date\n'
                 'x,"Theft, with ""quotes""",007,2015-07-01 10:00:00\n'
                 'y, spaced ,NA,2015-07-02\n'
                 'z,,N/A,NULL\n'
                 'w,NaN,0010,\n')
    df = read_csv_columns(spark, path, ["ppn", "Event_Reported_date", "Incident_Category"])
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("007", "2015-07-01 10:00:00", 'Theft, with "quotes"'),
                    (None, "2015-07-02", " spaced "),
                    (None, None, None),
                    ("0010", None, None)]


def test_missing_column_is_named(spark, workdir):
    path = write(workdir, "ppn,Incident_Category\n1,x\n")
    with pytest.raises(MissingColumnError, match="Event_Reported_date"):
        load_victim_reports_csv(spark, path)


def test_day_first_detected(spark, workdir):
    path = write(workdir, f"ppn,Event_Reported_date,Incident_Category\n"
                          f"A,01/07/2015,{DV}\nB,25/07/2015 13:45:00,{DV}\n")
    got = {r["ppn"]: r["Event_Reported_date"].isoformat()
           for r in load_victim_reports_csv(spark, path).collect()}
    assert got == {"A": "2015-07-01T00:00:00", "B": "2015-07-25T13:45:00"}


def test_ambiguous_column_reads_month_first(spark, workdir):
    path = write(workdir, f"ppn,Event_Reported_date,Incident_Category\nA,01/07/2015,{DV}\n")
    got = load_victim_reports_csv(spark, path).first()["Event_Reported_date"]
    assert got.isoformat() == "2015-01-07T00:00:00"


def test_invalid_date_raises_or_nulls(spark, workdir):
    path = write(workdir, f"ppn,Event_Reported_date,Incident_Category\n"
                          f"A,25/07/2015,{DV}\nB,31/02/2015,{DV}\n")
    with pytest.raises(Exception):
        load_victim_reports_csv(spark, path).collect()
    rows = {r["ppn"]: r["Event_Reported_date"]
            for r in load_victim_reports_csv(spark, path, on_bad="null").collect()}
    assert rows["B"] is None and rows["A"] is not None


def test_a_date_is_parsed_once_to_check_and_once_to_read_it(spark):
    dates = spark.createDataFrame([("13/02/2015",)], "d string")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(parse_timestamp_columns(dates, ["d"], "dd/MM/yyyy")).count("gettimestamp(") == 2


def test_only_reports_of_the_category_need_a_readable_date(spark, workdir):
    # Made-up rows for the test: a copy, missing dates and persons, and unreadable dates.
    rows = (f"ppn,Event_Reported_date,Incident_Category\n1,13/02/2015,{DV}\n1,13/02/2015,{DV}\n2,,{DV}\nNA,14/02/2015 10:00:00,{DV}\n"
            "3,31/02/2015,Theft\n4,soon,\n")
    got = domestic_violence_indicator_from_csv(spark, write(workdir, rows), f"{workdir}/out")
    assert sorted((r.ppn or "", r.DV_1415) for r in got.collect()) == [("", 1), ("1", 1)]
    with pytest.raises(Exception, match="bad Event_Reported_date value: 31/02/2015"):
        domestic_violence_indicator_from_csv(spark, write(workdir, f"{rows}5,31/02/2015,{DV}\n"), f"{workdir}/out")


def test_header_only_gives_empty_indicator(spark, workdir):
    path = write(workdir, "ppn,Event_Reported_date,Incident_Category\n")
    out = domestic_violence_indicator_from_csv(spark, path, os.path.join(workdir, "out"),
                                               date_format="yyyy-MM-dd")
    assert out.count() == 0
    assert out.columns[:2] == ["ppn", "DV_1011"] and len(out.columns) == 10


def test_indicator_file_round_trip(spark, workdir):
    # Made-up person keys: leading zeros, a null key, outer spaces.
    path = write(workdir, f"ppn,Event_Reported_date,Incident_Category\n"
                          f"007,2015-08-01,{DV}\n,2013-07-01,{DV}\n\" 12 \",2016-02-01,{DV}\n")
    out = domestic_violence_indicator_from_csv(spark, path, os.path.join(workdir, "out"))
    assert os.path.isdir(os.path.join(workdir, "out",
                                      "POLICE_Domestic_Violence_person_FY_indicator_1011_1819"))
    got = {(r["ppn"], r["DV_1516"], r["DV_1314"]) for r in out.collect()}
    assert got == {("007", 1, 0), (None, 0, 1), (" 12 ", 1, 0)}


def test_written_file_keeps_empty_text_apart_from_null(spark, workdir):
    from pyspark.sql import types as T
    from personyear.sources.csv_io import read_written_csv, write_csv
    # Made-up keys: empty text, null, spaces, a quote, a comma and a line break.
    rows = [("", 1), (None, 2), (" x ", 3), ('a,"b"\nc', 4)]
    df = spark.createDataFrame(rows, "ppn string, v int")
    path = os.path.join(workdir, "o")
    write_csv(df, path)
    schema = T.StructType([T.StructField("ppn", T.StringType()), T.StructField("v", T.IntegerType())])
    back = sorted((tuple(r) for r in read_written_csv(spark, path, schema).collect()), key=lambda r: r[1])
    assert back == rows


def test_format_is_detected_anew_for_replaced_files(spark, workdir):
    from personyear.plans.outcomes import SCHOOL_SUSPENSION, prepared_outcome
    # Made-up suspension rows: day-first, then rewritten month-first.
    schema = ("suspension_id long, ppn string, school_id long, SUSPENSION_FROM_DATE string, "
              "SUSPENSION_TO_DATE string, suspension_type string, ingested_at timestamp")
    path = os.path.join(workdir, "school_suspensions.parquet")
    day_first = [(1, "A", 1, "25/07/2015", "26/07/2015", "Short", None)]
    spark.createDataFrame(day_first, schema).write.parquet(path)
    got1 = prepared_outcome(spark, workdir, SCHOOL_SUSPENSION).records.collect()
    assert got1[0]["SUSPENSION_FROM_DATE"].isoformat() == "2015-07-25"
    month_first = [(1, "A", 1, "07/25/2015", "07/26/2015", "Short", None)]
    spark.createDataFrame(month_first, schema).write.mode("overwrite").parquet(path)
    got2 = prepared_outcome(spark, workdir, SCHOOL_SUSPENSION).records.collect()
    assert got2[0]["SUSPENSION_FROM_DATE"].isoformat() == "2015-07-25"


def test_times_that_a_zone_skips_are_read_as_written(spark):
    from personyear.functions.dates import parse_timestamp
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        df = spark.createDataFrame([("2015-10-04 02:30:00",), ("2015-02-30 01:00:00",)], "t string")
        got = [r[0] for r in df.select(parse_timestamp("t", "yyyy-MM-dd HH:mm:ss").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2015-10-04 02:30:00", None]


def test_files_without_line_breaks_split(spark, workdir):
    path = write(workdir, "a,ppn,b\n" + "x,1,y\n" * 20000)
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_csv_columns(spark, path, ["ppn"], multiline=False)
        assert df.count() == 20000 and df.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)
    broken = write(workdir, 'a,ppn,b\n"x\nz",1,y\n', "broken.csv")
    assert read_csv_columns(spark, broken, ["ppn"]).first()[0] == "1"
    with pytest.raises(Exception):
        read_csv_columns(spark, broken, ["ppn"], multiline=False).collect()
