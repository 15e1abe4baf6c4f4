"""Financial-year arithmetic as Spark Column expressions.

A financial year (FY) runs from 1 July to 30 June.  It is identified by its
four-digit *start* year: FY 2015 is 2015-07-01 00:00 to 2016-06-30 23:59:59.
The display label is the last two digits of the start and end years, so FY
2015 is ``1516``, FY 1999 is ``9900`` and FY 2009 is ``0910``.  Keeping the
four-digit start year as the working value avoids century slips: a report
dated August 1910 is FY 1910, never FY 2010.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

FY_START_MONTH = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fy_start(c: Column | str) -> Column:
    """FY start year of a date or timestamp: its year, minus one in
    January to June.  1 July 00:00 already belongs to the new year.  Null in,
    null out."""
    c = _col(c)
    return F.year(c) - (F.month(c) < FY_START_MONTH).cast("int")


def fy_end(c: Column | str) -> Column:
    """FY end year (the start year plus one)."""
    return fy_start(c) + 1


def two_digits(year: Column) -> Column:
    """Last two digits of a year as zero-padded text (2009 -> '09')."""
    return F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0")


def fy_label(start_year: Column | str) -> Column:
    """Four-character label of a FY start year (2015 -> '1516')."""
    y = _col(start_year)
    return F.concat(two_digits(y), two_digits(y + 1))


def label_of(year: int) -> str:
    """Python twin of :func:`fy_label` for naming columns and files."""
    return f"{year % 100:02d}{(year + 1) % 100:02d}"


def flag_name(prefix: str, year: int) -> str:
    """Indicator column name, e.g. ``flag_name('DV', 2015) == 'DV_1516'``."""
    return f"{prefix}_{label_of(year)}"


def fy_first_day(year: int) -> date:
    return date(year, FY_START_MONTH, 1)


def fy_first_instant(year: int) -> datetime:
    return datetime(year, FY_START_MONTH, 1)


def window_years(lo: int, hi: int) -> list[int]:
    """The start years of an inclusive FY window, oldest first."""
    lo, hi = int(lo), int(hi)
    if lo > hi:
        raise ValueError(f"reversed FY window: {lo} > {hi}")
    if lo < 1000 or hi > 9998:
        raise ValueError(f"FY window years must have four digits: {lo}..{hi}")
    return list(range(lo, hi + 1))


def year_from_label(label: str, century: int = 2000) -> int:
    """Start year of a four-character label such as ``'1516'``.

    The two halves must be consecutive years; ``century`` resolves the first
    half (``'9900'`` with century 1900 is 1999).
    """
    label = str(label)
    if len(label) != 4 or not label.isdigit():
        raise ValueError(f"FY label must be four digits: {label!r}")
    first, second = int(label[:2]), int(label[2:])
    if (first + 1) % 100 != second:
        raise ValueError(f"FY label halves are not consecutive years: {label!r}")
    return century + first


def window_from_labels(first: str, last: str, century: int = 2000) -> tuple[int, int]:
    """Start years of a window given as labels, e.g. ``('1011', '1819')``
    -> ``(2010, 2018)``.  ``century`` resolves the first label; the last
    label is placed at or after it, so ``('9596', '0001')`` with century
    1900 is 1995 to 2000.  Reversed or malformed windows are rejected."""
    lo = year_from_label(first, century)
    hi = year_from_label(last, century)
    if hi < lo:
        # Crossing into the next century, as long as the span stays short;
        # otherwise the labels are simply in the wrong order.
        hi += 100
        if hi - lo > 50:
            raise ValueError(f"reversed FY window: {first}..{last}")
    window_years(lo, hi)
    return lo, hi


def ntz(value: datetime | date) -> Column:
    """A ``timestamp_ntz`` literal, comparable with the extracts' columns
    and folded to a constant so range filters reach the Parquet scan.

    Built from text: a Python ``datetime`` literal would pass through the
    driver's local time zone and could move the instant on a cluster whose
    driver does not run in UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def fy_range_filter(c: Column | str, lo: int, hi: int, as_date: bool = False) -> Column:
    """Predicate ``c`` falls in FYs ``lo``..``hi``, written as a plain range
    on the raw column so Parquet min/max statistics can skip row groups.
    A test on ``fy_start(c)`` would not be pushed to the scan."""
    c = _col(c)
    if as_date:
        return (c >= F.lit(fy_first_day(lo))) & (c < F.lit(fy_first_day(hi + 1)))
    return (c >= ntz(fy_first_instant(lo))) & (c < ntz(fy_first_instant(hi + 1)))
