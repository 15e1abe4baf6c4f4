"""Reading dates held as text.

Extracts deliver dates as text with no declared format.  The format of a
column is decided once for the whole column: each candidate is tried on
every non-missing value in one distributed aggregate, and the candidate
that parses the most values wins (ties go to the earlier candidate).  Only
three counts come back to the driver, whatever the table size.

Values are classified as ``ok``, ``missing`` (null, empty or a null token)
or ``invalid`` (text that is not a real date in the chosen format, such as
``31/02/2015`` or ``00/00/0000``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Text that means "no value" in the extracts, compared case-insensitively
# after trimming.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NAN")

# Candidate day formats in tie-break order: ISO, month-first, day-first.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")

# The same with an optional time of day (fraction of up to six digits).
TIME_SUFFIX = "[ HH:mm:ss[.SSSSSS]]"
TIMESTAMP_FORMATS = tuple(f + TIME_SUFFIX for f in DATE_FORMATS)

OK, MISSING, INVALID = "ok", "missing", "invalid"

# Shapes of the candidate formats.  Text is parsed only when it has the
# shape: a strict parse that fails raises and catches an exception inside
# the JVM for every value, which dominates the cost of trying a wrong
# candidate on a whole column.  The shapes accept nothing the parser would
# reject on form alone, so results are unchanged.
_DAY = r"(0[1-9]|[12][0-9]|3[01])"
_MONTH = r"(0[1-9]|1[0-2])"
_TIME = r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
SHAPES = {
    "yyyy-MM-dd": rf"^[0-9]{{4}}-{_MONTH}-{_DAY}$",
    "MM/dd/yyyy": rf"^{_MONTH}/{_DAY}/[0-9]{{4}}$",
    "dd/MM/yyyy": rf"^{_DAY}/{_MONTH}/[0-9]{{4}}$",
}
SHAPES.update({f + TIME_SUFFIX: shape[:-1] + _TIME + "$" for f, shape in list(SHAPES.items())})


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed from both ends of date text: the characters Unicode
# and Python treat as white space (ASCII controls, separators and spaces).
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003"
               "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def trim_text(c: Column | str) -> Column:
    """Trim outer white space (including no-break and other Unicode
    spaces); a character trim, not a regex."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text with null tokens mapped to null."""
    trimmed = trim_text(c)
    return F.when(~F.upper(trimmed).isin(*NULL_TOKENS), trimmed)


def is_missing(c: Column | str) -> Column:
    return clean_text(c).isNull()


def _shaped(text: Column, fmt: str) -> Column:
    shape = SHAPES.get(fmt)
    return text if shape is None else F.when(text.rlike(shape), text)


def parse_date(c: Column | str, fmt: str) -> Column:
    """Strictly parse trimmed text as a date; null when it is not one.
    Null tokens never have a date's shape, so they need no separate test
    here."""
    return F.try_to_date(_shaped(trim_text(c), fmt), fmt)


def is_timestamp(c: Column | str, fmt: str) -> Column:
    """Whether trimmed text is a timestamp of the format.  The parse only tells
    that: its value would shift where the session's time zone skips an hour."""
    return F.try_to_timestamp(_shaped(trim_text(c), fmt), F.lit(fmt)).isNotNull()


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Strictly parse trimmed text as a ``timestamp_ntz``; null when it is
    not one."""
    return F.when(is_timestamp(c, fmt), F.to_timestamp_ntz(trim_text(c), F.lit(fmt)))


def date_status(c: Column | str, parsed: Column) -> Column:
    """'missing', 'ok' or 'invalid' for a text value and its parse."""
    return (F.when(is_missing(c), F.lit(MISSING))
            .when(parsed.isNotNull(), F.lit(OK))
            .otherwise(F.lit(INVALID)))


@dataclass(frozen=True)
class FormatChoice:
    column: str
    fmt: str
    counts: dict[str, int]

    @property
    def ambiguous(self) -> bool:
        best = self.counts[self.fmt]
        return sum(1 for v in self.counts.values() if v == best) > 1


def detect_format(df: DataFrame, columns: list[str] | tuple[str, ...],
                  candidates: tuple[str, ...] = DATE_FORMATS,
                  timestamps: bool = False) -> dict[str, FormatChoice]:
    """Pick each column's format: the candidate parsing the most values.

    One aggregate over the table computes a count per (column, candidate);
    only those counts reach the driver.  When month-first and day-first
    tie (every value has a day of 12 or less), month-first wins by the
    tie-break order and a warning is logged.
    """
    # Only a count is needed, so timestamps are checked but not read.
    fits = (lambda c, fmt: F.when(is_timestamp(c, fmt), True)) if timestamps else parse_date
    aggs = []
    for c in columns:
        for i, fmt in enumerate(candidates):
            aggs.append(F.count(fits(c, fmt)).alias(f"{c}__{i}"))
    row = df.agg(*aggs).first()
    choices = {}
    for c in columns:
        counts = {fmt: int(row[f"{c}__{i}"] or 0) for i, fmt in enumerate(candidates)}
        best = max(candidates, key=lambda f: (counts[f], -candidates.index(f)))
        choice = FormatChoice(c, best, counts)
        if choice.ambiguous and counts[best] > 0:
            log.warning("date format of %s is ambiguous %s; using %s", c, counts, best)
        choices[c] = choice
    return choices


def resolve_formats(df: DataFrame, columns, date_format: str | dict | None,
                    candidates: tuple[str, ...] = DATE_FORMATS,
                    timestamps: bool = False) -> dict[str, str]:
    """An explicit format (one for all columns, or one per column) wins;
    otherwise the format is detected from the data."""
    columns = list(columns)
    if isinstance(date_format, str):
        return {c: date_format for c in columns}
    given = dict(date_format or {})
    pending = [c for c in columns if c not in given]
    if pending:
        given |= {c: choice.fmt for c, choice in detect_format(df, pending, candidates, timestamps).items()}
    return given
