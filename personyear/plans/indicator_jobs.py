"""Indicator jobs: read an extract folder, build an indicator, write files.

Each public job takes ``(spark, tables_dir)`` and returns the indicator as
a DataFrame.  Jobs that publish a file write it under the session's output
folder (see :func:`personyear.session.output_dir`) and return the file read
back, so what a caller sees is exactly what was written.  Rows set aside
(null bounds, unreadable dates) are written beside it as a quarantine table
with a reason per row, and their count is logged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from personyear.operators.indicators import (PERSON, YEAR, flag_columns, narrow_flags,
                                             person_flags, widen_flags)
from personyear.operators.spells import ANCHOR, OVERLAP
from personyear.operators.versions import union_all
from personyear.plans.outcomes import (DOMESTIC_VIOLENCE, HOMELESSNESS, JUVENILE_JUSTICE,
                                       SCHOOL_SUSPENSION, Outcome, Prepared, pairs_of,
                                       prepared_outcome)
from personyear.session import scoped_dir
from personyear.sources.csv_io import read_written_csv, write_indicator_csv

log = logging.getLogger(__name__)


@dataclass
class IndicatorRun:
    """What an indicator job produced."""

    indicator: DataFrame
    path: str | None = None
    quarantine_path: str | None = None
    quarantine_count: int | None = None


def indicator_schema(prefix: str, lo: int, hi: int) -> T.StructType:
    return T.StructType([T.StructField("ppn", T.StringType())]
                        + [T.StructField(c, T.IntegerType()) for c in flag_columns(prefix, lo, hi)])


def write_quarantine(held: DataFrame, path: str) -> int:
    """Write set-aside rows (with their reasons) and return how many."""
    held.write.mode("overwrite").parquet(path)
    n = held.sparkSession.read.parquet(path).count()
    log.warning("%d row(s) set aside in %s", n, path)
    return n


def run_indicator(spark: SparkSession, tables_dir: str, outcome: Outcome,
                  rule: str = ANCHOR, current: bool = False, out_dir: str | None = None,
                  write_file: bool = True, write_held: bool = True,
                  date_format: str | dict | None = None, tag: str = "") -> IndicatorRun:
    """Build an outcome's indicator and publish it.

    With ``write_file`` the indicator goes to
    ``<out_dir>/<stem>_<first>_<last>`` as CSV and the returned frame is
    that file read back; otherwise the frame is the lazy plan.
    """
    prep = prepared_outcome(spark, tables_dir, outcome, current, date_format)
    return publish_indicator(spark, prep, out_dir or scoped_dir(spark, "indicators", tables_dir),
                             rule, write_file, write_held, tag)


def publish_indicator(spark: SparkSession, prep: Prepared, out_dir: str, rule: str = ANCHOR,
                      write_file: bool = True, write_held: bool = True,
                      tag: str = "") -> IndicatorRun:
    """Write the indicator of prepared records, and the rows set aside."""
    outcome = prep.outcome
    wide = widen_flags(pairs_of(prep, rule, outcome.lo, outcome.hi),
                       outcome.code, outcome.lo, outcome.hi)
    run = IndicatorRun(wide)
    if write_held and prep.quarantine is not None:
        run.quarantine_path = f"{out_dir}/{outcome.file_stem}{tag}_quarantine"
        run.quarantine_count = write_quarantine(prep.quarantine, run.quarantine_path)
    if write_file:
        run.path = write_indicator_csv(wide, out_dir, outcome.file_stem + tag,
                                       outcome.lo, outcome.hi)
        run.indicator = read_written_csv(spark, run.path,
                                         indicator_schema(outcome.code, outcome.lo, outcome.hi))
    return run


# --- the published indicator files (every row counts, anchor rule) -----------

def domestic_violence_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with a 'Domestic Violence-No Offence' victim report in each FY
    2010-11 to 2018-19, written as the police indicator file."""
    return run_indicator(spark, tables_dir, DOMESTIC_VIOLENCE).indicator


def homelessness_service_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FYs 2014-15 to 2018-19 touched by a homelessness support period (1-July
    anchor rule), written as the homelessness indicator file; periods with
    a null bound are quarantined."""
    return run_indicator(spark, tables_dir, HOMELESSNESS).indicator


def juvenile_justice_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FYs 2010-11 to 2018-19 with a custody admission (anchor rule); open
    stays end on admission; admissions without a date are quarantined."""
    return run_indicator(spark, tables_dir, JUVENILE_JUSTICE).indicator


def school_suspension_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FYs 2010-11 to 2018-19 with a school suspension (anchor rule) from
    text dates; missing or invalid dates are quarantined with a reason."""
    return run_indicator(spark, tables_dir, SCHOOL_SUSPENSION).indicator


# --- every-overlapped-year variants ----------------------------------------

def homelessness_service_indicator_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homelessness indicator counting every FY a support period overlaps."""
    return run_indicator(spark, tables_dir, HOMELESSNESS, rule=OVERLAP,
                         write_file=False, tag="_overlap").indicator


def juvenile_justice_indicator_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Custody indicator counting every FY a stay overlaps."""
    return run_indicator(spark, tables_dir, JUVENILE_JUSTICE, rule=OVERLAP,
                         write_file=False, tag="_overlap").indicator


def school_suspension_indicator_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspension indicator counting every FY a suspension overlaps."""
    return run_indicator(spark, tables_dir, SCHOOL_SUSPENSION, rule=OVERLAP,
                         write_file=False, tag="_overlap").indicator


# --- current-version variants ---------------------------------------------

def domestic_violence_indicator_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic violence indicator over each report's latest version only."""
    return run_indicator(spark, tables_dir, DOMESTIC_VIOLENCE, current=True,
                         write_file=False).indicator


def homelessness_service_indicator_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homelessness indicator over each support period's latest version."""
    return run_indicator(spark, tables_dir, HOMELESSNESS, current=True,
                         write_file=False, tag="_current").indicator


def juvenile_justice_indicator_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Custody indicator over each admission's latest version."""
    return run_indicator(spark, tables_dir, JUVENILE_JUSTICE, current=True,
                         write_file=False, tag="_current").indicator


def school_suspension_indicator_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspension indicator over each suspension's latest version, dates
    read day-first."""
    return run_indicator(spark, tables_dir, SCHOOL_SUSPENSION, current=True,
                         write_file=False, tag="_current").indicator


# --- other windows and shapes ----------------------------------------------

def domestic_violence_indicator_custom_window(spark: SparkSession, tables_dir: str,
                                              lo: int = 2019, hi: int = 2021) -> DataFrame:
    """Domestic violence indicator for a caller-chosen window (2019-20 to
    2021-22 by default); every window column is present even past the
    data's end."""
    return run_indicator(spark, tables_dir, DOMESTIC_VIOLENCE.window(lo, hi)).indicator


def spell_indicators_custom_window(spark: SparkSession, tables_dir: str,
                                   lo: int = 2009, hi: int = 2020) -> DataFrame:
    """The homelessness, custody and suspension files for a caller-chosen
    window (2009-10 to 2020-21 by default); returns what they flag as
    distinct (outcome, ppn, fy_start)."""
    flagged = []
    for outcome in (HOMELESSNESS, JUVENILE_JUSTICE, SCHOOL_SUSPENSION):
        wide = run_indicator(spark, tables_dir, outcome.window(lo, hi)).indicator
        flagged.append(narrow_flags(wide, outcome.code, lo, hi)
                       .select(F.lit(outcome.code).alias("outcome"), PERSON, YEAR))
    return union_all(flagged)


def person_fy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form domestic violence indicator with no window: every distinct
    (ppn, fy_start), century slips included."""
    prep = prepared_outcome(spark, tables_dir, DOMESTIC_VIOLENCE)
    return pairs_of(prep, ANCHOR, None, None)


def domestic_violence_person_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person: the column-wise maximum of their indicator rows,
    i.e. every FY 2010-11 to 2018-19 with a qualifying report."""
    o = DOMESTIC_VIOLENCE
    prep = prepared_outcome(spark, tables_dir, o)
    return person_flags(pairs_of(prep, ANCHOR, o.lo, o.hi, distinct=False), o.code, o.lo, o.hi)
