"""Changed person keys and refreshed outcomes, on cases written by hand."""
from datetime import datetime

from pyspark.sql import functions as F

from personyear.plans import incremental, relinkage
from personyear.plans.outcomes import OUTCOMES, load_source

from datapaths import data_dir


def test_keys_follow_the_dates_of_their_changes(spark, workdir):
    run = lambda n: datetime(2015, n, 1)
    changes = [
        ("a", "b", run(1)), ("b", "c", run(2)), ("b", "c", run(2)),  # a copy
        ("c", "a", run(3)),                                           # back to where it began
        ("p", "q", run(4)), ("q", "p", run(4)),                       # swapped in one run
        ("x", "y", run(6)), ("y", "z", run(5)),                       # y left before x came
    ] + [(f"k{i}", f"k{i + 1}", datetime(2000 + i, 1, 1)) for i in range(11)]
    df = spark.createDataFrame(changes, "old_ppn string, new_ppn string, changed_at timestamp_ntz")
    got = {r.old_ppn: r.new_ppn for r in relinkage.resolve_key_changes(df, workdir).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "p": "q", "q": "p", "x": "y", "y": "z", **{f"k{i}": "k11" for i in range(11)}}
    assert relinkage.resolve_key_changes(df.limit(0), f"{workdir}/none").isEmpty()


def test_refreshing_twice_changes_nothing(spark, workdir):
    rows = {code: load_source(spark, data_dir("odd"), o) for code, o in OUTCOMES.items()}
    late = {code: df.where("ingested_at >= timestamp_ntz'2018-07-01'") for code, df in rows.items()}
    incremental.write_outcomes(spark, f"{workdir}/a", {c: df.where("ingested_at < timestamp_ntz'2018-07-01'") for c, df in rows.items()})
    once = incremental.refresh_outcomes(spark, f"{workdir}/a", late, f"{workdir}/b")
    twice = incremental.refresh_outcomes(spark, f"{workdir}/b", late, f"{workdir}/c")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_a_correction_takes_its_year_away(spark, workdir):
    # Made-up reports: 1 moves to another year, 2 is no longer of the category, 3 keeps the year of 2's person.
    schema = "report_id long, ppn string, Event_Reported_date timestamp_ntz, Incident_Category string, ingested_at timestamp_ntz"
    category = OUTCOMES["DV"].category
    day = lambda y: datetime(y, 9, 1)
    first = spark.createDataFrame([(1, "a", day(2012), category, day(2013)), (2, "b", day(2014), category, day(2015)),
                                   (3, "b", day(2014), category, day(2015)), (4, "c", day(2014), category, day(2015))], schema)
    later = spark.createDataFrame([(1, "a", day(2013), category, day(2016)), (2, "b", day(2014), "Theft", day(2016)),
                                   (4, "c", day(2014), "Theft", day(2016))], schema)
    assert incremental.write_outcomes(spark, f"{workdir}/a", {"DV": first}).count() == 3
    got = incremental.refresh_outcomes(spark, f"{workdir}/a", {"DV": later}, f"{workdir}/b")
    assert sorted(got.select("ppn", "fy_start", "dv", F.col("hs")).collect()) == [("a", 2013, 1, 0), ("b", 2014, 1, 0)]


REPORTS = "report_id long, ppn string, Event_Reported_date timestamp_ntz, Incident_Category string, ingested_at timestamp_ntz"


def test_an_older_version_that_comes_again_brings_no_year_back(spark, workdir):
    # Made-up reports: one without a person, one that comes twice, and one that is later no longer of the category.
    category, day = OUTCOMES["DV"].category, lambda y: datetime(y, 9, 1)
    first = spark.createDataFrame([(1, "a", day(2012), category, day(2013)), (2, None, day(2012), category, day(2013))]
                                  + [(3, "b", day(2014), category, day(2015))] * 2, REPORTS)
    later = spark.createDataFrame([(1, "a", day(2012), None, day(2016))], REPORTS)
    incremental.write_outcomes(spark, f"{workdir}/0", {"DV": first})
    for n, rows in enumerate((later, first, later.limit(0))):
        got = incremental.refresh_outcomes(spark, f"{workdir}/{n}", {"DV": rows}, f"{workdir}/{n + 1}")
        assert [tuple(r) for r in got.select("ppn", "fy_start", "dv").collect()] == [("b", 2014, 1)]
    support = spark.read.parquet(f"{workdir}/3/support")
    assert support.count() == support.distinct().count() == 5


def test_a_refresh_orders_an_extract_once_and_shuffles_the_support_once(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    support = incremental.record_support({"DV": spark.createDataFrame([], REPORTS)})
    assert plan(support).count("Window [") == 1
    held = spark.createDataFrame([], support.schema)
    assert plan(incremental.latest_support(held, held)).count("Exchange") == 1
