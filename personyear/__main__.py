"""Run a job from the command line.

    python -m personyear list
    python -m personyear run <job> <tables_dir> [--out DIR] [--window FIRST LAST] [--master URL]
    python -m personyear csv <outcome> <extract.csv> <out_dir> [--window FIRST LAST] [--master URL]

``run`` builds the job over the extract folder ``tables_dir``.  Jobs that
publish files (indicators, current tables, quarantines) write them under
``--out`` (default: the session's output folder); the job's result table is
also written there as Parquet, under ``<out>/results/<job>``.

``csv`` makes one indicator from an extract that arrives as a headed CSV file, and
writes it to ``out_dir`` as CSV, with the rows set aside in a table beside it.
"""

from __future__ import annotations

import argparse
import sys

from personyear.plans import (custody, evaluation, followup, incremental, indicator_jobs, lifecourse, linkage, publishing,
                              quality, records, relinkage, services, victims)
from personyear.plans.outcomes import DOMESTIC_VIOLENCE, HOMELESSNESS, JUVENILE_JUSTICE, SCHOOL_SUSPENSION
from personyear.streaming import corrections
from personyear.streaming import jobs as streams

JOBS = {
    f.__name__: f for f in (
        indicator_jobs.domestic_violence_indicator,
        indicator_jobs.homelessness_service_indicator,
        indicator_jobs.juvenile_justice_indicator,
        indicator_jobs.school_suspension_indicator,
        indicator_jobs.homelessness_service_indicator_overlap,
        indicator_jobs.juvenile_justice_indicator_overlap,
        indicator_jobs.school_suspension_indicator_overlap,
        indicator_jobs.domestic_violence_indicator_current,
        indicator_jobs.homelessness_service_indicator_current,
        indicator_jobs.juvenile_justice_indicator_current,
        indicator_jobs.school_suspension_indicator_current,
        indicator_jobs.domestic_violence_indicator_custom_window,
        indicator_jobs.spell_indicators_custom_window,
        indicator_jobs.person_fy_pairs,
        indicator_jobs.domestic_violence_person_rollup,
        incremental.domestic_violence_indicator_incremental,
        records.victim_reports_current_versions,
        records.homeless_support_current_versions,
        records.jj_admissions_current_versions,
        records.school_suspensions_current_versions,
        records.event_fiscal_year,
        records.custody_stay_durations,
        records.spell_fy_anchors,
        records.spell_anchor_rows,
        records.negative_spell_filter,
        records.exact_duplicate_removal,
        records.school_suspension_dates_parse,
        records.victim_reports_validate,
        victims.category_counts_by_fy,
        victims.category_variant_audit,
        victims.top_person_keys,
        victims.dv_reports_children_present,
        victims.dv_reports_per_person_fy,
        victims.repeat_victimisation_365_days,
        custody.custody_legal_status_by_fy,
        custody.approx_stay_length_quantiles,
        custody.custody_days_per_person_fy,
        custody.centre_daily_occupancy,
        custody.custody_episodes,
        custody.custody_readmission_365_days,
        services.agency_clients_per_fy,
        services.open_support_periods_as_of,
        services.support_days_per_person_fy,
        services.support_during_custody,
        services.suspensions_per_school_fy,
        services.suspension_days_per_student_fy,
        linkage.all_outcomes_person_fy,
        linkage.person_fy_panel,
        linkage.persons_flagged_per_fy,
        linkage.approx_persons_flagged_per_fy,
        linkage.outcome_cooccurrence_by_fy,
        linkage.first_flagged_fy,
        linkage.longest_consecutive_dv_years,
        linkage.dv_then_custody_next_fy,
        linkage.suspension_cohort_custody_followup,
        linkage.anchor_vs_overlap_differences,
        linkage.source_presence_combinations,
        linkage.days_from_dv_to_custody,
        quality.extract_quality_report,
        quality.late_arrivals_by_fy,
        quality.correction_audit,
        quality.quarantine_summary,
        linkage.outcome_transitions_by_fy,
        custody.custody_episodes_per_person_fy,
        incremental.all_outcomes_current_refresh,
        relinkage.all_outcomes_relinked,
        relinkage.person_key_linkage_changes,
        evaluation.indicator_completeness_by_load_date,
        evaluation.indicator_window_summary,
        evaluation.support_matched_comparison,
        followup.dv_to_custody_survival,
        followup.support_propensity_comparison,
        lifecourse.service_pathways,
        lifecourse.life_course_groups,
        custody.custody_peak_per_centre_fy,
        services.agency_reporting_breaks,
        linkage.outcome_combination_estimates,
        publishing.suspension_counts_publishable,
        corrections.all_outcomes_corrected_stream,
        corrections.custody_overdue_alerts_stream,
        streams.victim_reports_stream_current,
        streams.domestic_violence_indicator_stream,
        streams.juvenile_justice_indicator_stream,
        streams.load_volume_by_day_stream,
        streams.homelessness_service_indicator_stream,
        streams.school_suspension_indicator_stream,
    )
}

CSV_OUTCOMES = {
    "domestic-violence": DOMESTIC_VIOLENCE,
    "homelessness": HOMELESSNESS,
    "juvenile-justice": JUVENILE_JUSTICE,
    "school-suspension": SCHOOL_SUSPENSION,
}


def run_csv(args: argparse.Namespace) -> None:
    """Make one indicator file from a CSV extract, and print its path."""
    from personyear.functions.fiscal import window_from_labels
    from personyear.plans.csv_jobs import indicator_from_csv
    from personyear.session import build_session
    from personyear.sources.csv_io import indicator_file_name

    outcome = CSV_OUTCOMES[args.outcome]
    if args.window:
        outcome = outcome.window(*window_from_labels(*args.window))
    spark = build_session(args.master, app_name=f"personyear-csv-{args.outcome}")
    out_dir = args.out_dir.rstrip("/")
    indicator_from_csv(spark, args.extract, out_dir, outcome, args.date_format, multiline=not args.single_line)
    print(f"{out_dir}/{indicator_file_name(outcome.file_stem, outcome.lo, outcome.hi)}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m personyear", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="output folder (default: the session's output folder)")
    run.add_argument("--master", help="Spark master (default: from the environment)")
    run.add_argument("--window", nargs=2, metavar=("FIRST", "LAST"),
                     help="FY window as labels, e.g. 1920 2122 (jobs with a window argument)")
    from_csv = sub.add_parser("csv", help="make an indicator from a CSV extract")
    from_csv.add_argument("outcome", choices=sorted(CSV_OUTCOMES))
    from_csv.add_argument("extract", help="CSV file, or a folder of them, with a header")
    from_csv.add_argument("out_dir")
    from_csv.add_argument("--window", nargs=2, metavar=("FIRST", "LAST"), help="FY window as labels, e.g. 1011 1819")
    from_csv.add_argument("--date-format", help="e.g. dd/MM/yyyy (default: the one that fits most dates)")
    from_csv.add_argument("--single-line", action="store_true",
                          help="no field holds a line break: many tasks can read one large file")
    from_csv.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0

    if args.command == "csv":
        run_csv(args)
        return 0

    from personyear.session import OUTPUT_DIR_CONF, build_session, output_dir
    extra = {OUTPUT_DIR_CONF: args.out} if args.out else None
    spark = build_session(args.master, app_name=f"personyear-{args.job}", extra=extra)
    kwargs = {}
    if args.window:
        from personyear.functions.fiscal import window_from_labels
        kwargs["lo"], kwargs["hi"] = window_from_labels(*args.window)
    result = JOBS[args.job](spark, args.tables_dir, **kwargs)
    target = f"{output_dir(spark)}/results/{args.job}"
    result.write.mode("overwrite").parquet(target)
    print(target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
