"""Property checks of the spell rules against a direct Python statement of
them, over generated spells (including negative and zero-length ones)."""
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from personyear.operators.spells import spell_years

LO, HI = 2010, 2018

starts = st.datetimes(min_value=datetime(2007, 1, 1), max_value=datetime(2020, 12, 31))
lengths = st.one_of(st.just(timedelta(0)), st.timedeltas(min_value=timedelta(hours=-30),
                                                           max_value=timedelta(days=1200)))
spells = st.lists(st.tuples(starts, lengths), min_size=20, max_size=60)


def anchor_rule(s: datetime, e: datetime) -> set[int]:
    anchors = [y for y in range(1990, 2030)
               if date(y, 7, 1) >= s.date() and datetime(y, 7, 1) <= e]
    years = set(anchors) if anchors else {s.year}
    return {y for y in years if LO <= y <= HI}


def overlap_rule(s: datetime, e: datetime) -> set[int]:
    fy = lambda t: t.year - (1 if t.month < 7 else 0)
    return {y for y in range(fy(s), fy(e) + 1) if LO <= y <= HI}


@settings(max_examples=6, deadline=None)
@given(spells)
def test_spell_years_match_rules(spark, rows):
    data = [(i, s, s + d) for i, (s, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, s timestamp_ntz, e timestamp_ntz")
    got = {r["id"]: (set(r["a"]), set(r["o"])) for r in df.select(
        "id", spell_years("s", "e", "anchor", LO, HI).alias("a"),
        spell_years("s", "e", "overlap", LO, HI).alias("o")).collect()}
    for i, s, e in data:
        assert got[i][0] == anchor_rule(s, e), (s, e)
        if e >= s:
            assert got[i][1] == overlap_rule(s, e), (s, e)
