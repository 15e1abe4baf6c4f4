"""The four outcome indicators and how each source is cleaned.

=================  ==================  =====  ============  ===================
outcome            extract             kind   window        cleaning
=================  ==================  =====  ============  ===================
DV  (police)       victim_reports      event  2010 - 2018   exact category
HS  (homeless)     homeless_support    spell  2014 - 2018   null bound set aside
JJ_Adm (custody)   jj_admissions       spell  2010 - 2018   null admission set
                                                            aside; open stays
                                                            end on admission
Sus (school)       school_suspensions  spell  2010 - 2018   text dates; missing
                                                            or invalid set aside
=================  ==================  =====  ============  ===================

Spells ending before they start are dropped everywhere (compared as
timestamps, so one hour counts); zero-length spells are kept.  Every row
counts by default, repeats and corrected versions included; ``current=True``
first keeps each record's latest-loaded version.

The result of each outcome is its set of (ppn, fy_start) pairs; the wide
indicator file and every cross-outcome analysis are built from those pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.functions.dates import DATE_FORMATS, date_status, parse_date, resolve_formats
from personyear.functions.text import DV_CATEGORY
from personyear.operators.cleaning import (drop_negative_spells, fill_missing_end, filter_category,
                                           quarantine_split)
from personyear.operators.indicators import PERSON, YEAR, event_pairs, spell_pairs, widen_flags
from personyear.operators.spells import ANCHOR
from personyear.operators.versions import current_versions
from personyear.sources.tables import (EXTRACTS, HOMELESS_SUPPORT, JJ_ADMISSIONS,
                                       SCHOOL_SUSPENSIONS, VICTIM_REPORTS, Extract, read_table)

DAY_FIRST = "dd/MM/yyyy"


@dataclass(frozen=True)
class Outcome:
    """One outcome indicator: its source, window, naming and cleaning."""

    code: str
    extract: Extract
    lo: int
    hi: int
    file_stem: str
    kind: str = "spell"
    fill_end: bool = False
    category: str | None = None

    def window(self, lo: int | None = None, hi: int | None = None) -> "Outcome":
        return replace(self, lo=self.lo if lo is None else lo, hi=self.hi if hi is None else hi)


DOMESTIC_VIOLENCE = Outcome("DV", EXTRACTS[VICTIM_REPORTS], 2010, 2018,
                            "POLICE_Domestic_Violence_person_FY_indicator",
                            kind="event", category=DV_CATEGORY)
HOMELESSNESS = Outcome("HS", EXTRACTS[HOMELESS_SUPPORT], 2014, 2018,
                       "DCJ_HOMELESSNESS_ServiceUse_person_FY_indicator")
JUVENILE_JUSTICE = Outcome("JJ_Adm", EXTRACTS[JJ_ADMISSIONS], 2010, 2018,
                           "DCJ_JUVENILE_JUSTICE_Admission_person_FY_indicator", fill_end=True)
SCHOOL_SUSPENSION = Outcome("Sus", EXTRACTS[SCHOOL_SUSPENSIONS], 2010, 2018,
                            "DOE_SUSPENSIONS_SchoolSuspension_person_FY_indicator")

OUTCOMES = {o.code: o for o in (DOMESTIC_VIOLENCE, HOMELESSNESS, JUVENILE_JUSTICE, SCHOOL_SUSPENSION)}


@dataclass
class Prepared:
    """Cleaned records of one outcome, plus the rows set aside."""

    outcome: Outcome
    records: DataFrame          # ppn, start[, end]
    quarantine: DataFrame | None
    as_date: bool = False


def load_source(spark: SparkSession, tables_dir: str, outcome: Outcome,
                current: bool = False) -> DataFrame:
    """The outcome's extract, narrowed to current versions if asked."""
    ex = outcome.extract
    df = read_table(spark, tables_dir, ex.name)
    if current:
        df = current_versions(df, ex.id_col, ex.ingested_col)
    return df


def parse_text_spell_dates(df: DataFrame, start: str, end: str,
                           date_format: str | dict | None = None) -> DataFrame:
    """Parse two text date columns (format detected over the whole column
    unless given) and add ``<col>_status`` columns."""
    fmts = resolve_formats(df, [start, end], date_format, DATE_FORMATS)
    parsed = {c: parse_date(c, fmts[c]) for c in (start, end)}
    # Each value is parsed once, inside a one-row generator.  Later filters
    # on the parsed dates stay above it: had the dates been plain projected
    # columns, the optimizer would push those filters below the projection
    # and substitute - so repeat - the parsing expression in every one.
    fields = [*[parsed[c].alias(c) for c in (start, end)],
              *[date_status(c, parsed[c]).alias(f"{c}_status") for c in (start, end)]]
    return df.select(*[c for c in df.columns if c not in (start, end)],
                     F.inline(F.array(F.struct(*fields))))


def prepare(df: DataFrame, outcome: Outcome, date_format: str | dict | None = None) -> Prepared:
    """Clean one outcome's records from its extract rows."""
    ex = outcome.extract
    person = F.col(ex.person_col).alias(PERSON)
    if outcome.kind == "event":
        records = df
        if outcome.category is not None:
            records = filter_category(records, "Incident_Category", outcome.category)
        return Prepared(outcome, records.select(person, F.col(ex.start_col)), None)

    start, end = ex.start_col, ex.end_col
    if ex.text_dates:
        return prepare_parsed(parse_text_spell_dates(df, start, end, date_format),
                              outcome)
    if outcome.fill_end:
        reason = F.when(F.col(start).isNull(), F.lit(f"null {start}"))
    else:
        reason = (F.when(F.col(start).isNull(), F.lit(f"null {start}"))
                  .when(F.col(end).isNull(), F.lit(f"null {end}")))
    clean, held = quarantine_split(df, reason)
    return _finish(outcome, clean, held, as_date=False)


def prepare_parsed(parsed: DataFrame, outcome: Outcome) -> Prepared:
    """Clean a text-date outcome from rows whose dates are already parsed
    (see :func:`parse_text_spell_dates`): rows with a missing or invalid
    date are set aside with the reason naming the column."""
    start, end = outcome.extract.start_col, outcome.extract.end_col
    reason = (F.when(F.col(f"{start}_status") != "ok",
                     F.concat(F.col(f"{start}_status"), F.lit(f" {start}")))
              .when(F.col(f"{end}_status") != "ok",
                    F.concat(F.col(f"{end}_status"), F.lit(f" {end}"))))
    clean, held = quarantine_split(parsed, reason)
    statuses = (f"{start}_status", f"{end}_status")
    return _finish(outcome, clean.drop(*statuses), held.drop(*statuses), as_date=True)


def _finish(outcome: Outcome, clean: DataFrame, held: DataFrame, as_date: bool) -> Prepared:
    ex = outcome.extract
    start, end = ex.start_col, ex.end_col
    clean = drop_negative_spells(clean, start, end)
    if outcome.fill_end:
        clean = fill_missing_end(clean, start, end)
    person = F.col(ex.person_col).alias(PERSON)
    return Prepared(outcome, clean.select(person, F.col(start), F.col(end)), held, as_date)


def prepared_outcome(spark: SparkSession, tables_dir: str, outcome: Outcome,
                     current: bool = False, date_format: str | dict | None = None) -> Prepared:
    """Read and clean one outcome's extract from ``tables_dir``.  Current-
    version runs read suspension dates day-first; otherwise their format is
    detected."""
    if outcome.extract.text_dates and current and date_format is None:
        date_format = DAY_FIRST
    return prepare(load_source(spark, tables_dir, outcome, current), outcome, date_format)


def pairs_of(prep: Prepared, rule: str = ANCHOR, lo: int | None = None,
             hi: int | None = None, distinct: bool = True) -> DataFrame:
    """(ppn, fy_start) pairs of prepared records in the window ``lo..hi``
    (an end given as ``None`` is open), distinct unless ``distinct`` is
    false - for callers whose own aggregate removes repeats."""
    o = prep.outcome
    ex = o.extract
    if o.kind == "event":
        return event_pairs(prep.records, ex.start_col, PERSON, lo, hi, distinct)
    return spell_pairs(prep.records, ex.start_col, ex.end_col, rule, PERSON, lo, hi,
                       prep.as_date, distinct)


def outcome_pairs(spark: SparkSession, tables_dir: str, outcome: Outcome,
                  rule: str = ANCHOR, current: bool = False,
                  date_format: str | dict | None = None) -> DataFrame:
    """The (ppn, fy_start) pairs an outcome flags in its own window."""
    prep = prepared_outcome(spark, tables_dir, outcome, current, date_format)
    return pairs_of(prep, rule, outcome.lo, outcome.hi)


def indicator(spark: SparkSession, tables_dir: str, outcome: Outcome,
              rule: str = ANCHOR, current: bool = False,
              date_format: str | dict | None = None) -> DataFrame:
    """The wide indicator table of an outcome (no files written)."""
    pairs = outcome_pairs(spark, tables_dir, outcome, rule, current, date_format)
    return widen_flags(pairs, outcome.code, outcome.lo, outcome.hi)


__all__ = [
    "Outcome", "OUTCOMES", "DOMESTIC_VIOLENCE", "HOMELESSNESS", "JUVENILE_JUSTICE",
    "SCHOOL_SUSPENSION", "Prepared", "prepare", "prepare_parsed", "prepared_outcome", "pairs_of",
    "outcome_pairs", "indicator", "load_source", "parse_text_spell_dates", "YEAR", "PERSON",
]
