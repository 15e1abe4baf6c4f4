"""Row cleaning: de-duplication, category filter, spell sanity rules.

All of these are narrow (per-row) except :func:`dedup_records`, which is
one hash aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default); nulls compare equal."""
    if columns:
        df = df.select(*columns)
    return df.distinct()


def filter_category(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (case-sensitive);
    nulls are dropped.  Pushed down to the Parquet scan."""
    return df.filter(F.col(column) == F.lit(value))


def spell_duration_days(start: Column | str, end: Column | str) -> Column:
    """End minus start in whole days, rounded down: a spell ending one hour
    before it starts is -1 day, 23 hours is 0, 25 hours is 1.  Null if
    either bound is null.  Works for dates and timestamps."""
    s, e = _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def is_negative_spell(start: Column | str, end: Column | str) -> Column:
    """True when both bounds are known and the end is before the start
    (compared as timestamps, so one hour counts).  False when a bound is
    null."""
    return F.coalesce(_col(end) < _col(start), F.lit(False))


def drop_negative_spells(df: DataFrame, start: str, end: str) -> DataFrame:
    """Remove spells that end before they start; keep zero-length spells
    and spells with an unknown bound."""
    return df.filter(~is_negative_spell(start, end))


def fill_missing_end(df: DataFrame, start: str, end: str) -> DataFrame:
    """A missing end means the spell ended on its start (a same-day spell)."""
    return df.withColumn(end, F.coalesce(F.col(end), F.col(start)))


def quarantine_split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows on a nullable reason expression: rows with a reason go to
    the quarantine frame (with a ``reason`` column), the rest pass on.
    Both halves are lazy filters over the same input."""
    tagged = df.withColumn("_reason", reason)
    clean = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    held = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, held
