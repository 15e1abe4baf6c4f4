"""Hand-derived spell cases under the anchor and overlap rules."""
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from personyear.operators.cleaning import spell_duration_days
from personyear.operators.indicators import spell_pairs
from personyear.operators.spells import anchor_dates, anchor_years
from personyear.plans.outcomes import JUVENILE_JUSTICE, HOMELESSNESS, prepare

D = datetime
SPELLS = [
    ("S01", D(2015, 8, 1), D(2015, 9, 1), 31, {2015}, {2015}),
    ("S02", D(2016, 2, 1), D(2016, 3, 1), 29, {2016}, {2015}),
    ("S03", D(2016, 6, 15), D(2016, 7, 15), 30, {2016}, {2015, 2016}),
    ("S04", D(2014, 3, 1), D(2016, 8, 1), 884, {2014, 2015, 2016}, {2013, 2014, 2015, 2016}),
    ("S05", D(2015, 7, 1, 15), D(2016, 7, 1), 365, {2015, 2016}, {2015, 2016}),
    ("S06", D(2015, 12, 1), D(2016, 6, 30, 23, 59, 59), 212, {2015}, {2015}),
    ("S07", D(2015, 9, 10), D(2015, 9, 1), -9, set(), set()),
    ("S08", D(2015, 9, 1, 10), D(2015, 9, 1, 9), -1, set(), set()),
    ("S09", D(2015, 9, 1), D(2015, 9, 1), 0, {2015}, {2015}),
    ("S10", D(2017, 3, 1), None, None, {2017}, {2016}),
    ("S11", D(2010, 2, 1), D(2010, 3, 1), 28, {2010}, set()),
    ("S12", D(2018, 9, 1), D(2019, 8, 1), 334, set(), {2018}),
    ("S13", D(2019, 2, 1), D(2019, 3, 1), 28, set(), {2018}),
    ("S14", None, D(2015, 9, 1), None, set(), set()),
]
SCHEMA = "PPN string, AdmissionDate timestamp_ntz, DischargeDate timestamp_ntz"


@pytest.fixture()
def admissions(spark):
    return spark.createDataFrame([(p, s, e) for p, s, e, *_ in SPELLS], SCHEMA)


def test_duration_days_round_down(spark, admissions):
    got = {r[0]: r[1] for r in admissions.select(
        "PPN", spell_duration_days("AdmissionDate", "DischargeDate")).collect()}
    assert got == {p: d for p, _, _, d, _, _ in SPELLS}


@pytest.mark.parametrize("rule,pos", [("anchor", 4), ("overlap", 5)])
def test_rules_with_filled_ends(spark, admissions, rule, pos):
    prep = prepare(admissions, JUVENILE_JUSTICE)
    got = set(map(tuple, spell_pairs(prep.records, "AdmissionDate", "DischargeDate", rule,
                                     lo=2010, hi=2018).collect()))
    expected = {(row[0], y) for row in SPELLS for y in row[pos]}
    assert got == expected
    held = [r["PPN"] for r in prep.quarantine.collect()]
    assert held == ["S14"]


def test_null_end_is_set_aside_without_filling(spark):
    rows = [(p, s, e) for p, s, e, *_ in SPELLS]
    df = spark.createDataFrame(rows, "ppn string, Initial_SP_Start timestamp_ntz, "
                                     "Latest_SP_Finished timestamp_ntz")
    prep = prepare(df, HOMELESSNESS)
    held = sorted(r["ppn"] for r in prep.quarantine.collect())
    assert held == ["S10", "S14"]
    kept = {r["ppn"] for r in prep.records.collect()}
    assert "S07" not in kept and "S08" not in kept and "S09" in kept


def test_anchor_dates_and_edges(spark):
    df = spark.createDataFrame([
        (D(2015, 7, 1, 15), D(2015, 7, 1, 10)),   # negative, still holds 1 July
        (D(2015, 8, 1), D(2016, 7, 1)),           # ends exactly at 1 July 00:00
        (D(2015, 8, 1), D(2015, 7, 1)),           # negative, no anchor
        (None, D(2015, 7, 1)),
    ], "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(anchor_dates("s", "e")).collect()]
    assert [None if g is None else [d.isoformat() for d in g] for g in got] == [
        ["2015-07-01"], ["2016-07-01"], [], None]
    years = [r[0] for r in df.select(anchor_years("s", "e")).collect()]
    assert years == [[2015], [2016], [], None]


def test_zero_length_spell_under_overlap_equals_event(spark):
    rows = [("A", D(2016, 2, 1), D(2016, 2, 1)), ("B", D(2016, 7, 1), D(2016, 7, 1))]
    df = spark.createDataFrame(rows, "ppn string, s timestamp_ntz, e timestamp_ntz")
    got = set(map(tuple, spell_pairs(df, "s", "e", "overlap").collect()))
    assert got == {("A", 2015), ("B", 2016)}
    fy = set(map(tuple, df.select("ppn", (F.year("s") - (F.month("s") < 7).cast("int"))).collect()))
    assert got == fy


def test_spell_rules_do_not_depend_on_session_time_zone(spark, admissions):
    def run():
        prep = prepare(admissions, JUVENILE_JUSTICE)
        return {rule: set(map(tuple, spell_pairs(prep.records, "AdmissionDate", "DischargeDate",
                                                 rule, lo=2010, hi=2018).collect()))
                for rule in ("anchor", "overlap")}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == run()


def test_spell_person_fy_widens_the_pairs(spark, admissions):
    from personyear.operators.indicators import flag_columns, spell_person_fy
    prep = prepare(admissions, JUVENILE_JUSTICE)
    wide = spell_person_fy(prep.records, "AdmissionDate", "DischargeDate", "JJ_Adm", 2010, 2018)
    cols = flag_columns("JJ_Adm", 2010, 2018)
    got = {(r["ppn"], 2010 + [r[c] for c in cols].index(1)) for r in wide.collect()}
    assert got == {(row[0], y) for row in SPELLS for y in row[4]}
