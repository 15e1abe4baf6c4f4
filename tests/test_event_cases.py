"""Hand-derived event cases: which financial years a dated report flags."""
from datetime import datetime

from personyear.operators.indicators import flag_columns
from personyear.plans.outcomes import DOMESTIC_VIOLENCE, pairs_of, prepare
from personyear.operators.indicators import widen_flags

DV = "Domestic Violence-No Offence"
SCHEMA = "ppn string, Event_Reported_date timestamp_ntz, Incident_Category string"

ROWS = [
    ("P01", datetime(2010, 6, 30, 23, 59, 59), DV),
    ("P02", datetime(2010, 7, 1), DV),
    ("P03", datetime(2019, 6, 30, 23, 59, 59), DV),
    ("P04", datetime(2019, 7, 1), DV),
    ("P05", datetime(2015, 8, 1), DV),
    ("P05", datetime(2015, 8, 1), DV),
    ("P05", datetime(2016, 2, 29), DV),
    ("P06", datetime(2012, 1, 15), DV),
    ("P06", datetime(2014, 12, 31), DV),
    ("P07", datetime(2015, 8, 1), "Other"),
    ("P08", datetime(2015, 8, 1), "domestic violence-no offence"),
    ("P09", datetime(2015, 8, 1), None),
    ("P10", None, DV),
    ("P11", datetime(1910, 8, 1), DV),
    (None, datetime(2013, 7, 1), DV),
]


def build(spark, rows=ROWS, lo=2010, hi=2018):
    o = DOMESTIC_VIOLENCE.window(lo, hi)
    df = spark.createDataFrame(rows, SCHEMA)
    return widen_flags(pairs_of(prepare(df, o), "anchor", lo, hi), "DV", lo, hi)


def as_pairs(df, lo=2010, hi=2018):
    cols = flag_columns("DV", lo, hi)
    out = set()
    for r in df.collect():
        flags = [r[c] for c in cols]
        assert sum(flags) == 1, "each row has exactly one flag"
        out.add((r["ppn"], lo + flags.index(1)))
    return out


def test_event_indicator_rows(spark):
    df = build(spark)
    assert df.columns == ["ppn"] + flag_columns("DV", 2010, 2018)
    assert dict(df.dtypes)["DV_1213"] == "int"
    assert df.count() == 6
    assert as_pairs(df) == {("P02", 2010), ("P03", 2018), ("P05", 2015), ("P06", 2011),
                            ("P06", 2014), (None, 2013)}


def test_empty_years_still_have_columns(spark):
    df = build(spark)
    for c in ("DV_1213", "DV_1617", "DV_1718"):
        assert df.agg({c: "max"}).first()[0] == 0


def test_duplicating_and_reordering_input_changes_nothing(spark):
    assert as_pairs(build(spark, ROWS * 2)) == as_pairs(build(spark, list(reversed(ROWS))))


def test_narrow_window_equals_filtered_wide_window(spark):
    wide = {p for p in as_pairs(build(spark)) if 2012 <= p[1] <= 2015}
    assert as_pairs(build(spark, lo=2012, hi=2015), 2012, 2015) == wide


def test_window_past_the_data_keeps_all_columns(spark):
    df = build(spark, lo=2019, hi=2021)
    assert df.columns == ["ppn", "DV_1920", "DV_2021", "DV_2122"]
    assert as_pairs(df, 2019, 2021) == {("P04", 2019)}


def test_results_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        sydney = as_pairs(build(spark))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sydney == as_pairs(build(spark))


def test_building_blocks_agree_with_the_job_path(spark):
    from personyear.operators.indicators import any_flag, event_person_fy
    df = spark.createDataFrame(ROWS, SCHEMA).filter(f"Incident_Category = '{DV}'")
    wide = event_person_fy(df, "Event_Reported_date", "DV", 2010, 2018)
    assert as_pairs(wide) == as_pairs(build(spark))
    flags = flag_columns("DV", 2010, 2018)
    assert wide.filter(any_flag(flags)).count() == wide.count()
