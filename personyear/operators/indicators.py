"""Person-year indicators: long (person, year) pairs and their wide form.

Work stays in long form - one row per distinct (person, FY start year) -
until the very end, where :func:`widen_flags` adds one 0/1 column per
window year in a single projection.  The only shuffle is the ``distinct``
on (person, year), whose map-side partial aggregate collapses every
person's repeated records (including a placeholder key holding a large
share of the rows) to at most one row per year per map task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personyear.functions.fiscal import flag_name, fy_range_filter, fy_start, window_years
from personyear.operators.spells import ANCHOR, expand_spell_years, spell_window_prefilter

PERSON = "ppn"
YEAR = "fy_start"


def widen_flags(pairs: DataFrame, prefix: str, lo: int, hi: int,
                person: str = PERSON, year: str = YEAR) -> DataFrame:
    """One-hot encode the year of each (person, year) row.

    Every window year gets an ``int`` column ``<prefix>_<yyzz>`` - present
    even when no row has that year - holding 1 for the row's year and 0
    otherwise.  Rows outside the window are dropped.  The row count is not
    reduced: a person flagged in two years keeps two rows.
    """
    years = window_years(lo, hi)
    y = F.col(year)
    flags = [(y == F.lit(v)).cast("int").alias(flag_name(prefix, v)) for v in years]
    return pairs.filter(y.between(lo, hi)).select(F.col(person).alias(PERSON), *flags)


def flag_columns(prefix: str, lo: int, hi: int) -> list[str]:
    return [flag_name(prefix, v) for v in window_years(lo, hi)]


def any_flag(flags: list[str]) -> Column:
    """Row sum of the flag columns is above zero."""
    return reduce(add, [F.col(c) for c in flags]) > 0


def narrow_flags(wide: DataFrame, prefix: str, lo: int, hi: int,
                 person: str = PERSON) -> DataFrame:
    """Inverse of :func:`widen_flags`: (person, year) pairs from flag rows."""
    years = window_years(lo, hi)
    y = F.coalesce(*[F.when(F.col(flag_name(prefix, v)) == 1, F.lit(v)) for v in years])
    return wide.select(F.col(person).alias(PERSON), y.alias(YEAR)).filter(F.col(YEAR).isNotNull())


def event_pairs(df: DataFrame, date_col: str, person: str = PERSON,
                lo: int | None = None, hi: int | None = None,
                distinct: bool = True) -> DataFrame:
    """Distinct (person, FY) of dated events; null dates never count.

    With a window, the filter is a plain range on the date so it reaches
    the Parquet scan.
    """
    if lo is not None and hi is not None:
        df = df.filter(fy_range_filter(date_col, lo, hi))
    else:
        df = df.filter(F.col(date_col).isNotNull())
    pairs = df.select(F.col(person).alias(PERSON), fy_start(date_col).alias(YEAR))
    return pairs.distinct() if distinct else pairs


def spell_pairs(df: DataFrame, start: str, end: str, rule: str = ANCHOR,
                person: str = PERSON, lo: int | None = None, hi: int | None = None,
                as_date: bool = False, distinct: bool = True) -> DataFrame:
    """Distinct (person, FY) of cleaned spells under ``rule``.

    The input must already be cleaned (no null bounds, no negative spells);
    see :mod:`personyear.plans.outcomes` for the per-source cleaning.
    """
    pre = spell_window_prefilter(start, end, rule, lo, hi, as_date)
    expanded = expand_spell_years(df.filter(pre).select(person, start, end),
                                  start, end, rule, lo, hi, year_col=YEAR)
    pairs = expanded.select(F.col(person).alias(PERSON), F.col(YEAR))
    return pairs.distinct() if distinct else pairs


def event_person_fy(df: DataFrame, date_col: str, prefix: str, lo: int, hi: int,
                    person: str = PERSON) -> DataFrame:
    """Indicator table of dated events: one row per person and FY in
    ``lo..hi`` with exactly one flag set."""
    return widen_flags(event_pairs(df, date_col, person, lo, hi), prefix, lo, hi)


def spell_person_fy(df: DataFrame, start: str, end: str, prefix: str, lo: int, hi: int,
                    rule: str = ANCHOR, person: str = PERSON, as_date: bool = False) -> DataFrame:
    """Indicator table of cleaned spells under ``rule``."""
    return widen_flags(spell_pairs(df, start, end, rule, person, lo, hi, as_date), prefix, lo, hi)


def person_flags(pairs: DataFrame, prefix: str, lo: int, hi: int) -> DataFrame:
    """One row per person with a 0/1 column per window year: the
    column-wise maximum of the person's indicator rows.  A single grouped
    aggregate; repeated pairs are folded map-side."""
    years = window_years(lo, hi)
    y = F.col(YEAR)
    aggs = [F.max((y == F.lit(v)).cast("int")).alias(flag_name(prefix, v)) for v in years]
    return pairs.filter(y.between(lo, hi)).groupBy(PERSON).agg(*aggs)
