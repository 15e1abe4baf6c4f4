"""Plan shape: filters reach the scan, no Python in the indicator plans,
and one shuffle per indicator."""
import contextlib
import io

import re

from personyear.plans.outcomes import (DOMESTIC_VIOLENCE, HOMELESSNESS, JUVENILE_JUSTICE,
                                       indicator)

from datapaths import data_dir


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_event_filters_reach_the_scan(spark):
    df = indicator(spark, data_dir("sf0.001"), DOMESTIC_VIOLENCE)
    plan = plan_text(df)
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    for f in ("EqualTo(Incident_Category,Domestic Violence-No Offence)",
              "GreaterThanOrEqual(Event_Reported_date,2010-07-01T00:00)",
              "LessThan(Event_Reported_date,2019-07-01T00:00)"):
        assert f in pushed
    assert "ReadSchema: struct<ppn:string,Event_Reported_date:timestamp_ntz,Incident_Category:string>" in plan


def test_spell_indicators_are_one_shuffle_without_python(spark):
    for outcome in (HOMELESSNESS, JUVENILE_JUSTICE):
        plan = plan_text(indicator(spark, data_dir("sf0.001"), outcome))
        assert plan.count("Exchange (") == 1, plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_category_normalizer_runs_on_distinct_values(spark):
    from datapaths import data_dir
    from personyear.plans.victims import category_variant_audit
    plan = category_variant_audit(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("Aggregate")


def test_person_key_with_a_line_break_fails_the_format_rule(spark):
    from personyear.plans.records import validation_failures
    df = spark.sql("""SELECT 1L report_id, concat('000000000001', chr(10)) ppn, timestamp_ntz'2015-01-01' Event_Reported_date,
                      'x' Incident_Category, timestamp_ntz'2015-01-02' ingested_at""")
    assert [r["rule"] for r in validation_failures(df).collect()] == ["ppn_format"]


def test_no_narrative_text_is_shuffled(spark):
    from personyear.plans.quality import correction_audit, extract_quality_report
    from personyear.plans.victims import dv_reports_children_present
    for job in (dv_reports_children_present, extract_quality_report, correction_audit):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
        lines = plan.toString().splitlines()
        texts = {found for line in lines if "Relation" in line for found in re.findall(r"narrative#\d+", line)}
        for line in lines:
            assert "Relation" in line or "Project" in line or not texts & set(re.findall(r"narrative#\d+", line)), line
