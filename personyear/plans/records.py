"""Record-level jobs: current versions, FY assignment, spell measures,
validation and text-date parsing.  Each keeps one row per record version
(or per record) and so scales linearly; the only shuffles are the
de-duplication of versions and the current-version pick.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.functions.dates import (DATE_FORMATS, date_status, parse_date, resolve_formats,
                                        trim_text)
from personyear.functions.fiscal import fy_end, fy_label, fy_start
from personyear.operators.cleaning import (drop_negative_spells, fill_missing_end,
                                           is_negative_spell, spell_duration_days)
from personyear.operators.spells import anchor_dates, anchor_rows
from personyear.operators.versions import distinct_versions
from personyear.session import scoped_dir
from personyear.sources.tables import (EXTRACTS, HOMELESS_SUPPORT, JJ_ADMISSIONS,
                                       SCHOOL_SUSPENSIONS, VICTIM_REPORTS, read_table)
from personyear.sources.writers import publish_current_table, write_table


# --- current versions ------------------------------------------------------

def current_table(spark: SparkSession, tables_dir: str, name: str,
                  out_dir: str | None = None, merge: bool = False) -> DataFrame:
    """Publish the current version of every record of an extract as a new
    snapshot of the current table, and return it.

    The extract holds every version, so by default the snapshot replaces
    the earlier one.  With ``merge=True`` (for partial extracts) it is
    merged into the earlier snapshot instead: per id the version with the
    greatest ``ingested_at`` wins, so an older extract never rolls a record
    back.
    """
    ex = EXTRACTS[name]
    df = read_table(spark, tables_dir, name)
    path = (f"{out_dir}/current/{name}" if out_dir
            else f"{scoped_dir(spark, 'current', tables_dir)}/{name}")
    return publish_current_table(df, path, ex.id_col, ex.ingested_col, merge=merge)


def victim_reports_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-loaded version of each victim report, written as the current
    victim_reports table."""
    return current_table(spark, tables_dir, VICTIM_REPORTS)


def homeless_support_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-loaded version of each support period, written as the current
    homeless_support table."""
    return current_table(spark, tables_dir, HOMELESS_SUPPORT)


def jj_admissions_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-loaded version of each custody admission, written as the
    current jj_admissions table."""
    return current_table(spark, tables_dir, JJ_ADMISSIONS)


def school_suspensions_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-loaded version of each suspension, written as the current
    school_suspensions table."""
    return current_table(spark, tables_dir, SCHOOL_SUSPENSIONS)


# --- financial years and spell measures -------------------------------------

def event_fiscal_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each victim report version's FY: start year, end year and label."""
    df = distinct_versions(read_table(spark, tables_dir, VICTIM_REPORTS,
                                      ["report_id", "ingested_at", "Event_Reported_date"]),
                           "report_id")
    d = F.col("Event_Reported_date")
    return df.select("report_id", "ingested_at",
                     fy_start(d).alias("fy_start"), fy_end(d).alias("fy_end"),
                     fy_label(fy_start(d)).alias("fy_label"))


def _stay_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_versions(read_table(spark, tables_dir, JJ_ADMISSIONS,
                                        ["admission_id", "ingested_at",
                                         "AdmissionDate", "DischargeDate"]), "admission_id")


def custody_stay_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days (rounded down) from admission to discharge of every
    custody stay version; negative stays keep their negative length."""
    df = _stay_versions(spark, tables_dir)
    return df.select("admission_id", "ingested_at",
                     spell_duration_days("AdmissionDate", "DischargeDate").alias("duration_days"))


def spell_fy_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 1 July inside each custody stay version, ascending."""
    df = _stay_versions(spark, tables_dir)
    return df.select("admission_id", "ingested_at",
                     anchor_dates("AdmissionDate", "DischargeDate").alias("anchors"))


def spell_anchor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned custody stay versions expanded to one row per anchor year,
    or one row with the admission's calendar year when there is none."""
    df = _stay_versions(spark, tables_dir).filter(F.col("AdmissionDate").isNotNull())
    df = fill_missing_end(drop_negative_spells(df, "AdmissionDate", "DischargeDate"),
                          "AdmissionDate", "DischargeDate")
    rows = anchor_rows(df, "AdmissionDate", "DischargeDate", year_col="fy_start",
                       anchor_col="anchor")
    return rows.select("admission_id", "ingested_at", F.col("fy_start").cast("int"), "anchor")


def negative_spell_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support periods minus those ending before they start; rows with a
    null bound or zero length stay, repeats stay repeated."""
    df = read_table(spark, tables_dir, HOMELESS_SUPPORT)
    return df.filter(~is_negative_spell("Initial_SP_Start", "Latest_SP_Finished"))


def exact_duplicate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (person, admission, discharge) triples of the custody
    extract; nulls compare equal."""
    df = read_table(spark, tables_dir, JJ_ADMISSIONS, ["PPN", "AdmissionDate", "DischargeDate"])
    return df.distinct().withColumnRenamed("PPN", "ppn")


# --- text dates ------------------------------------------------------------

def school_suspension_dates_parse(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Parse the suspension extract's text dates, one row per version, with
    'ok' / 'missing' / 'invalid' per value.  Each column's format is the
    candidate (ISO, month-first, day-first) that parses the most of its
    values over the whole table.  Versions holding an invalid value are
    written to a quarantine table naming the column."""
    cols = ["SUSPENSION_FROM_DATE", "SUSPENSION_TO_DATE"]
    table = read_table(spark, tables_dir, SCHOOL_SUSPENSIONS, ["suspension_id", "ingested_at", *cols])
    fmts = resolve_formats(table, cols, None, DATE_FORMATS)
    raw = distinct_versions(table, "suspension_id")
    out = raw.select(
        "suspension_id", "ingested_at",
        parse_date(cols[0], fmts[cols[0]]).alias("from_date"),
        parse_date(cols[1], fmts[cols[1]]).alias("to_date"),
        date_status(cols[0], parse_date(cols[0], fmts[cols[0]])).alias("from_status"),
        date_status(cols[1], parse_date(cols[1], fmts[cols[1]])).alias("to_status"),
    )
    held = raw.select(
        "suspension_id", "ingested_at",
        F.explode(F.filter(F.array(
            F.when(date_status(cols[0], parse_date(cols[0], fmts[cols[0]])) == "invalid",
                   F.lit(cols[0])),
            F.when(date_status(cols[1], parse_date(cols[1], fmts[cols[1]])) == "invalid",
                   F.lit(cols[1]))), lambda x: x.isNotNull())).alias("invalid_column"),
        *cols)
    base = out_dir or scoped_dir(spark, "school_suspension_dates", tables_dir)
    write_table(held, f"{base}/quarantine")
    return out


# --- validation ------------------------------------------------------------

VALIDATION_RULES = ("null_person", "null_date", "date_out_of_range", "null_category",
                    "ppn_format")
EARLIEST_PLAUSIBLE_DATE = date(1990, 1, 1)


def _blank(c) -> F.Column:
    """Null, or nothing left after trimming white space."""
    return c.isNull() | (trim_text(c) == F.lit(""))


def failed_rules() -> F.Column:
    """The rules that a victim report version fails, as an array."""
    ppn, d, cat = F.col("ppn"), F.col("Event_Reported_date"), F.col("Incident_Category")
    checks = [
        ("null_person", _blank(ppn)),
        ("null_date", d.isNull()),
        ("date_out_of_range", d.isNotNull() & (
            (d < F.lit(EARLIEST_PLAUSIBLE_DATE).cast("timestamp_ntz")) | (d > F.col("ingested_at")))),
        ("null_category", _blank(cat)),
        ("ppn_format", ~_blank(ppn) & ~ppn.rlike(r"\A[0-9]{12}\z")),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def validation_failures(df: DataFrame) -> DataFrame:
    """(report_id, ingested_at, rule) for every rule a version fails."""
    return df.select("report_id", "ingested_at", F.explode(failed_rules()).alias("rule"))


def victim_reports_validate(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Check each victim report version against basic rules; versions that
    pass all are written to a clean table, failures (one row per version
    and rule) to a quarantine table.  Returns the failures."""
    base = out_dir or scoped_dir(spark, "victim_reports_validate", tables_dir)
    versions = distinct_versions(read_table(spark, tables_dir, VICTIM_REPORTS), "report_id")
    write_table(validation_failures(versions), f"{base}/quarantine")
    write_table(versions.filter(F.size(failed_rules()) == 0), f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine")
