"""Every job against its DuckDB statement, on the smallest sample folder
and on the folder of odd rows (nulls, repeated rows, repeated keys)."""
import math

import duckdb
import pytest

from personyear.plans import (custody, duckdb_sql as sql, evaluation, followup, incremental, indicator_jobs, linkage,
                              quality, records, relinkage, services, victims)
from personyear.streaming import corrections, jobs as streams

from datapaths import data_dir

EXTRACTS = ["victim_reports", "homeless_support", "jj_admissions", "school_suspensions"]
TABLES = [*EXTRACTS, *(f"{t}_rekeyed" for t in EXTRACTS), "person_key_crosswalk"]

CASES = {
    "domestic_violence_indicator": (indicator_jobs.domestic_violence_indicator, sql.DOMESTIC_VIOLENCE_INDICATOR),
    "homelessness_service_indicator": (indicator_jobs.homelessness_service_indicator, sql.HOMELESSNESS_SERVICE_INDICATOR),
    "juvenile_justice_indicator": (indicator_jobs.juvenile_justice_indicator, sql.JUVENILE_JUSTICE_INDICATOR),
    "school_suspension_indicator": (indicator_jobs.school_suspension_indicator, sql.SCHOOL_SUSPENSION_INDICATOR),
    "homelessness_service_indicator_overlap": (indicator_jobs.homelessness_service_indicator_overlap, sql.HOMELESSNESS_SERVICE_INDICATOR_OVERLAP),
    "juvenile_justice_indicator_overlap": (indicator_jobs.juvenile_justice_indicator_overlap, sql.JUVENILE_JUSTICE_INDICATOR_OVERLAP),
    "school_suspension_indicator_overlap": (indicator_jobs.school_suspension_indicator_overlap, sql.SCHOOL_SUSPENSION_INDICATOR_OVERLAP),
    "domestic_violence_indicator_current": (indicator_jobs.domestic_violence_indicator_current, sql.DOMESTIC_VIOLENCE_INDICATOR_CURRENT),
    "homelessness_service_indicator_current": (indicator_jobs.homelessness_service_indicator_current, sql.HOMELESSNESS_SERVICE_INDICATOR_CURRENT),
    "juvenile_justice_indicator_current": (indicator_jobs.juvenile_justice_indicator_current, sql.JUVENILE_JUSTICE_INDICATOR_CURRENT),
    "school_suspension_indicator_current": (indicator_jobs.school_suspension_indicator_current, sql.SCHOOL_SUSPENSION_INDICATOR_CURRENT),
    "domestic_violence_indicator_custom_window": (indicator_jobs.domestic_violence_indicator_custom_window, sql.DOMESTIC_VIOLENCE_INDICATOR_CUSTOM_WINDOW),
    "person_fy_pairs": (indicator_jobs.person_fy_pairs, sql.PERSON_FY_PAIRS),
    "domestic_violence_person_rollup": (indicator_jobs.domestic_violence_person_rollup, sql.DOMESTIC_VIOLENCE_PERSON_ROLLUP),
    "domestic_violence_indicator_incremental": (incremental.domestic_violence_indicator_incremental, sql.DOMESTIC_VIOLENCE_INDICATOR),
    "victim_reports_current_versions": (records.victim_reports_current_versions, sql.VICTIM_REPORTS_CURRENT_VERSIONS),
    "homeless_support_current_versions": (records.homeless_support_current_versions, sql.HOMELESS_SUPPORT_CURRENT_VERSIONS),
    "jj_admissions_current_versions": (records.jj_admissions_current_versions, sql.JJ_ADMISSIONS_CURRENT_VERSIONS),
    "school_suspensions_current_versions": (records.school_suspensions_current_versions, sql.SCHOOL_SUSPENSIONS_CURRENT_VERSIONS),
    "event_fiscal_year": (records.event_fiscal_year, sql.EVENT_FISCAL_YEAR),
    "spell_duration_days": (records.custody_stay_durations, sql.SPELL_DURATION_DAYS),
    "spell_fy_anchors": (records.spell_fy_anchors, sql.SPELL_FY_ANCHORS),
    "spell_anchor_rows": (records.spell_anchor_rows, sql.SPELL_ANCHOR_ROWS),
    "negative_spell_filter": (records.negative_spell_filter, sql.NEGATIVE_SPELL_FILTER),
    "exact_duplicate_removal": (records.exact_duplicate_removal, sql.EXACT_DUPLICATE_REMOVAL),
    "school_suspension_dates_parse": (records.school_suspension_dates_parse, sql.SCHOOL_SUSPENSION_DATES_PARSE),
    "victim_reports_validate": (records.victim_reports_validate, sql.VICTIM_REPORTS_VALIDATE),
    "category_counts_by_fy": (victims.category_counts_by_fy, sql.CATEGORY_COUNTS_BY_FY),
    "top_person_keys": (victims.top_person_keys, sql.TOP_PERSON_KEYS),
    "dv_reports_children_present": (victims.dv_reports_children_present, sql.DV_REPORTS_CHILDREN_PRESENT),
    "dv_reports_per_person_fy": (victims.dv_reports_per_person_fy, sql.DV_REPORTS_PER_PERSON_FY),
    "repeat_victimisation_365_days": (victims.repeat_victimisation_365_days, sql.REPEAT_VICTIMISATION_365_DAYS),
    "custody_legal_status_by_fy": (custody.custody_legal_status_by_fy, sql.CUSTODY_LEGAL_STATUS_BY_FY),
    "custody_days_per_person_fy": (custody.custody_days_per_person_fy, sql.CUSTODY_DAYS_PER_PERSON_FY),
    "centre_daily_occupancy": (custody.centre_daily_occupancy, sql.CENTRE_DAILY_OCCUPANCY),
    "custody_episodes": (custody.custody_episodes, sql.CUSTODY_EPISODES),
    "custody_readmission_365_days": (custody.custody_readmission_365_days, sql.CUSTODY_READMISSION_365_DAYS),
    "agency_clients_per_fy": (services.agency_clients_per_fy, sql.AGENCY_CLIENTS_PER_FY),
    "open_support_periods_as_of": (services.open_support_periods_as_of, sql.OPEN_SUPPORT_PERIODS_AS_OF),
    "support_days_per_person_fy": (services.support_days_per_person_fy, sql.SUPPORT_DAYS_PER_PERSON_FY),
    "support_during_custody": (services.support_during_custody, sql.SUPPORT_DURING_CUSTODY),
    "suspensions_per_school_fy": (services.suspensions_per_school_fy, sql.SUSPENSIONS_PER_SCHOOL_FY),
    "suspension_days_per_student_fy": (services.suspension_days_per_student_fy, sql.SUSPENSION_DAYS_PER_STUDENT_FY),
    "all_outcomes_person_fy": (linkage.all_outcomes_person_fy, sql.ALL_OUTCOMES_PERSON_FY),
    "person_fy_panel": (linkage.person_fy_panel, sql.PERSON_FY_PANEL),
    "persons_flagged_per_fy": (linkage.persons_flagged_per_fy, sql.PERSONS_FLAGGED_PER_FY),
    "outcome_cooccurrence_by_fy": (linkage.outcome_cooccurrence_by_fy, sql.OUTCOME_COOCCURRENCE_BY_FY),
    "first_flagged_fy": (linkage.first_flagged_fy, sql.FIRST_FLAGGED_FY),
    "longest_consecutive_dv_years": (linkage.longest_consecutive_dv_years, sql.LONGEST_CONSECUTIVE_DV_YEARS),
    "dv_then_custody_next_fy": (linkage.dv_then_custody_next_fy, sql.DV_THEN_CUSTODY_NEXT_FY),
    "suspension_cohort_custody_followup": (linkage.suspension_cohort_custody_followup, sql.SUSPENSION_COHORT_CUSTODY_FOLLOWUP),
    "anchor_vs_overlap_differences": (linkage.anchor_vs_overlap_differences, sql.ANCHOR_VS_OVERLAP_DIFFERENCES),
    "source_presence_combinations": (linkage.source_presence_combinations, sql.SOURCE_PRESENCE_COMBINATIONS),
    "days_from_dv_to_custody": (linkage.days_from_dv_to_custody, sql.DAYS_FROM_DV_TO_CUSTODY),
    "extract_quality_report": (quality.extract_quality_report, sql.EXTRACT_QUALITY_REPORT),
    "late_arrivals_by_fy": (quality.late_arrivals_by_fy, sql.LATE_ARRIVALS_BY_FY),
    "correction_audit": (quality.correction_audit, sql.CORRECTION_AUDIT),
    "quarantine_summary": (quality.quarantine_summary, sql.QUARANTINE_SUMMARY),
    "outcome_transitions_by_fy": (linkage.outcome_transitions_by_fy, sql.OUTCOME_TRANSITIONS_BY_FY),
    "custody_episodes_per_person_fy": (custody.custody_episodes_per_person_fy, sql.CUSTODY_EPISODES_PER_PERSON_FY),
    "all_outcomes_current_refresh": (incremental.all_outcomes_current_refresh, sql.ALL_OUTCOMES_CURRENT),
    "all_outcomes_relinked": (relinkage.all_outcomes_relinked, sql.ALL_OUTCOMES_RELINKED),
    "person_key_linkage_changes": (relinkage.person_key_linkage_changes, sql.PERSON_KEY_LINKAGE_CHANGES),
    "indicator_completeness_by_load_date": (evaluation.indicator_completeness_by_load_date, sql.INDICATOR_COMPLETENESS_BY_LOAD_DATE),
    "indicator_window_summary": (evaluation.indicator_window_summary, sql.INDICATOR_WINDOW_SUMMARY),
    "support_matched_comparison": (evaluation.support_matched_comparison, sql.SUPPORT_MATCHED_COMPARISON),
    "dv_to_custody_survival": (followup.dv_to_custody_survival, sql.DV_TO_CUSTODY_SURVIVAL),
    "custody_peak_per_centre_fy": (custody.custody_peak_per_centre_fy, sql.CUSTODY_PEAK_PER_CENTRE_FY),
    "all_outcomes_corrected_stream": (corrections.all_outcomes_corrected_stream, sql.ALL_OUTCOMES_CORRECTED),
    "custody_overdue_alerts_stream": (corrections.custody_overdue_alerts_stream, sql.CUSTODY_OVERDUE_ALERTS),
    "victim_reports_stream_current": (streams.victim_reports_stream_current, sql.VICTIM_REPORTS_CURRENT_VERSIONS),
    "domestic_violence_indicator_stream": (streams.domestic_violence_indicator_stream, sql.DOMESTIC_VIOLENCE_INDICATOR),
    "juvenile_justice_indicator_stream": (streams.juvenile_justice_indicator_stream, sql.JUVENILE_JUSTICE_INDICATOR),
    "load_volume_by_day_stream": (streams.load_volume_by_day_stream, sql.LOAD_VOLUME_BY_DAY),
    "homelessness_service_indicator_stream": (streams.homelessness_service_indicator_stream, sql.HOMELESSNESS_SERVICE_INDICATOR),
    "school_suspension_indicator_stream": (streams.school_suspension_indicator_stream, sql.SCHOOL_SUSPENSION_INDICATOR),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


_duck = {}


def duck(folder):
    if folder not in _duck:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _duck[folder] = con
    return _duck[folder]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    job, statement = CASES[name]
    df = job(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    res = duck(folder).execute(statement)
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert df.columns == [d[0] for d in res.description]
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_category_variants(spark, scale):
    from personyear.functions.text import DV_CATEGORY, normalize_label_py
    folder = data_dir(scale)
    got = {r["category"]: r["n_rows"] for r in victims.category_variant_audit(spark, folder).collect()}
    rows = duck(folder).execute("SELECT Incident_Category, count(*) FROM victim_reports "
                                "WHERE Incident_Category IS NOT NULL GROUP BY 1").fetchall()
    target = normalize_label_py(DV_CATEGORY)
    want = {c: n for c, n in rows if c != DV_CATEGORY and normalize_label_py(c) == target}
    assert got == want and DV_CATEGORY not in got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approximate_counts_within_two_percent(spark, scale):
    folder = data_dir(scale)
    exact = {(r[0], r[1]): r[2] for r in linkage.persons_flagged_per_fy(spark, folder).collect()}
    approx = {(r[0], r[1]): r[2] for r in linkage.approx_persons_flagged_per_fy(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert (approx[k] == 0) if n == 0 else math.isclose(approx[k], n, rel_tol=0.02), k


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stay_length_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    lengths = duck(folder).execute(f"""
        SELECT {sql._fy('s')} AS y, date_diff('microsecond', s, e) / 86400000000.0 AS len
        FROM (SELECT AdmissionDate AS s, COALESCE(DischargeDate, AdmissionDate) AS e
              FROM {sql._current('jj_admissions', 'admission_id')}
              WHERE AdmissionDate IS NOT NULL AND NOT COALESCE(DischargeDate < AdmissionDate, FALSE))""").fetchall()
    by_year = {}
    for y, v in lengths:
        by_year.setdefault(y, []).append(v)
    rows = custody.approx_stay_length_quantiles(spark, folder).collect()
    assert {r["fy_start"] for r in rows} == set(by_year)
    for r in rows:
        vals = sorted(by_year[r["fy_start"]])
        n = len(vals)
        assert r["n_stays"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - r[col]) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
