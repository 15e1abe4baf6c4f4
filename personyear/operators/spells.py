"""Which financial years a spell (start/end interval) counts for.

Two rules are offered:

``anchor``
    The rule the published indicator files use.  A spell counts for the FY
    opened by each 1 July from its start's *date* to its end (inclusive; a
    spell ending exactly at 1 July 00:00 includes it).  A spell holding no
    1 July counts for the *calendar* year of its start, so a February 2016
    spell lands in FY 2016 (2016-17).

``overlap``
    Every FY the spell overlaps: ``fy(start)`` to ``fy(end)``.  This suits
    new analyses; ``anchor`` stays the default so published indicators keep
    their meaning.

Years are generated as integer arrays with ``sequence`` and expanded with a
lateral ``explode`` - no join, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personyear.functions.fiscal import FY_START_MONTH, fy_start, ntz

ANCHOR, OVERLAP = "anchor", "overlap"
RULES = (ANCHOR, OVERLAP)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty_years() -> Column:
    return F.array().cast("array<int>")


def first_anchor_year(start: Column | str) -> Column:
    """Year of the first 1 July on or after the start's date."""
    return fy_start(F.date_sub(F.to_date(_col(start)), 1)) + 1


def last_anchor_year(end: Column | str) -> Column:
    """Year of the last 1 July 00:00 at or before the end."""
    return fy_start(_col(end))


def anchor_years(start: Column | str, end: Column | str) -> Column:
    """Ascending years of every 1 July inside the spell; empty when there is
    none (as for most negative spells); null when a bound is null."""
    a, b = first_anchor_year(start), last_anchor_year(end)
    years = F.when(a <= b, F.sequence(a, b)).otherwise(_empty_years())
    return F.when(_col(start).isNull() | _col(end).isNull(), F.lit(None)).otherwise(years)


def anchor_dates(start: Column | str, end: Column | str) -> Column:
    """The 1 July dates themselves (``array<date>``)."""
    return F.transform(anchor_years(start, end),
                       lambda y: F.make_date(y, F.lit(FY_START_MONTH), F.lit(1)))


def _clipped_sequence(a: Column, b: Column, lo: int | None, hi: int | None) -> Column:
    lo_c = a if lo is None else F.greatest(a, F.lit(lo))
    hi_c = b if hi is None else F.least(b, F.lit(hi))
    return F.when(lo_c <= hi_c, F.sequence(lo_c, hi_c)).otherwise(_empty_years())


def _in_window(y: Column, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (y >= F.lit(lo))
    if hi is not None:
        cond = cond & (y <= F.lit(hi))
    return cond


def spell_years(start: Column | str, end: Column | str, rule: str,
                lo: int | None = None, hi: int | None = None) -> Column:
    """Years a spell counts for under ``rule``, restricted to ``lo..hi``.

    For ``anchor`` the "no 1 July" test runs on the unclipped anchors and
    only then are the years clipped to the window, so a spell whose only
    anchor lies outside the window does not fall back to its start year.
    """
    if rule == ANCHOR:
        a, b = first_anchor_year(start), last_anchor_year(end)
        fallback = F.year(_col(start))
        return F.when(a <= b, _clipped_sequence(a, b, lo, hi)).otherwise(
            F.when(_in_window(fallback, lo, hi), F.array(fallback)).otherwise(_empty_years()))
    if rule == OVERLAP:
        return _clipped_sequence(fy_start(start), fy_start(end), lo, hi)
    raise ValueError(f"rule must be one of {RULES}, got {rule!r}")


def spell_window_prefilter(start: str, end: str, rule: str,
                           lo: int | None, hi: int | None, as_date: bool = False) -> Column:
    """A necessary condition for a spell to count in ``lo..hi``, stated on
    the raw columns so Parquet statistics can skip row groups.

    Under ``anchor`` a spell can count for the calendar year of its start,
    so the bounds are 1 January of ``lo`` (on the end) and 1 January of
    ``hi + 1`` (on the start) rather than the FY edges.  Null bounds pass,
    so later steps can quarantine or reject them.
    """
    from datetime import date
    cond = F.lit(True)
    mk = (lambda y, m, d: F.lit(date(y, m, d))) if as_date else \
        (lambda y, m, d: ntz(date(y, m, d)))
    if hi is not None:
        upper = mk(hi + 1, 1, 1) if rule == ANCHOR else mk(hi + 1, FY_START_MONTH, 1)
        cond = cond & (F.col(start).isNull() | (F.col(start) < upper))
    if lo is not None:
        lower = mk(lo, 1, 1) if rule == ANCHOR else mk(lo, FY_START_MONTH, 1)
        cond = cond & (F.col(end).isNull() | (F.col(end) >= lower))
    return cond


def expand_spell_years(df: DataFrame, start: str, end: str, rule: str,
                       lo: int | None = None, hi: int | None = None,
                       year_col: str = "fy_start") -> DataFrame:
    """One row per (spell, counted year); spells counting for no year in the
    window produce no row."""
    return df.withColumn(year_col, F.explode(spell_years(start, end, rule, lo, hi)))


def anchor_rows(df: DataFrame, start: str, end: str,
                year_col: str = "fy_start", anchor_col: str = "anchor") -> DataFrame:
    """One row per 1 July inside each spell (``anchor`` = that date,
    ``year_col`` = its year); a spell with none gives one row with a null
    anchor and its start's calendar year."""
    exploded = df.select("*", F.explode_outer(anchor_dates(start, end)).alias(anchor_col))
    return exploded.withColumn(
        year_col, F.coalesce(F.year(F.col(anchor_col)), F.year(F.col(start))))
