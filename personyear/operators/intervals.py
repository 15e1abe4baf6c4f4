"""Calendar coverage of date intervals without expanding them to days.

Counting the distinct dates a person spent in custody (or support, or
suspension) must count two overlapping stays once.  Expanding every stay
to one row per day multiplies the data by the mean stay length; sorting
each person's stays to merge them puts a whole person - and a placeholder
key can hold a third of the rows - into one task.

Instead each interval is cut at month boundaries and each piece becomes a
31-bit day mask (bit ``d - 1`` set when day ``d`` of that month is
covered).  ``bit_or`` over a key and month is the union of the pieces: an
associative aggregate that Spark combines map-side, so a hot key is folded
to one row per month per map task before the shuffle, and the shuffle key
(key, month) spreads even one person's rows over many partitions.
``bit_count`` of the merged mask is the number of covered dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personyear.functions.fiscal import fy_start

MONTH = "month"
MASK = "day_mask"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_pieces(df: DataFrame, start_date: str, end_date: str,
                 keep: list[str]) -> DataFrame:
    """One row per (interval, calendar month it touches) with the month's
    first day and the clipped first/last covered day.  Intervals whose end
    is before their start produce nothing."""
    s, e = F.col(start_date), F.col(end_date)
    months = F.when(s <= e, F.sequence(F.trunc(s, "month"), F.trunc(e, "month"),
                                       F.expr("INTERVAL 1 MONTH")))
    pieces = df.select(*keep, s.alias("_s"), e.alias("_e"),
                       F.explode(months).alias(MONTH))
    return pieces.select(
        *keep, MONTH,
        F.greatest(F.col("_s"), F.col(MONTH)).alias("_lo"),
        F.least(F.col("_e"), F.last_day(F.col(MONTH))).alias("_hi"),
    )


def day_mask(lo_day: Column, hi_day: Column) -> Column:
    """Bits ``lo_day - 1`` .. ``hi_day - 1`` set, as a ``bigint``."""
    width = hi_day - lo_day + 1
    ones = F.call_function("shiftleft", F.lit(1).cast("long"), width) - F.lit(1).cast("long")
    return F.call_function("shiftleft", ones, lo_day - 1)


def monthly_masks(df: DataFrame, keys: list[str], start_date: str, end_date: str) -> DataFrame:
    """Union of covered days per (keys, month) as a day mask.

    ``start_date``/``end_date`` are dates, both ends inclusive.
    """
    pieces = month_pieces(df, start_date, end_date, keys)
    masked = pieces.select(*keys, MONTH,
                           day_mask(F.dayofmonth("_lo"), F.dayofmonth("_hi")).alias(MASK))
    return masked.groupBy(*keys, MONTH).agg(F.bit_or(MASK).alias(MASK))


def covered_days_per_fy(df: DataFrame, keys: list[str], start_date: str, end_date: str,
                        out_col: str = "days") -> DataFrame:
    """Distinct covered dates per (keys, FY start year)."""
    masks = monthly_masks(df, keys, start_date, end_date)
    return (masks.groupBy(*keys, fy_start(MONTH).alias("fy_start"))
                 .agg(F.sum(F.bit_count(MASK)).cast("long").alias(out_col)))


def covered_dates(masks: DataFrame, keys: list[str], out_col: str = "day") -> DataFrame:
    """Expand merged month masks back into one row per covered date.  Use
    only where the output itself is per day."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(30)),
                    lambda i: F.call_function("shiftright", F.col(MASK), i).bitwiseAND(F.lit(1)) == 1)
    offsets = masks.select(*keys, MONTH, F.explode(bits).alias("_offset"))
    return offsets.select(*keys, F.date_add(F.col(MONTH), F.col("_offset")).alias(out_col))


def shared_days(left: DataFrame, right: DataFrame, key: str,
                left_cols: tuple[str, str], right_cols: tuple[str, str],
                left_keep: list[str], right_keep: list[str]) -> DataFrame:
    """Pairs of intervals with the same ``key`` that share at least one
    date, with the number of shared dates.

    A range join: both sides are cut into calendar months and joined on
    (key, month), so only intervals meeting in a month are compared - never
    all pairs of a key.  A pair meeting in several months is kept once, in
    the month where the shared span begins.
    """
    ls, le = left_cols
    rs, re_ = right_cols
    lm = left.select(key, *left_keep, F.col(ls).alias("_ls"), F.col(le).alias("_le"),
                     F.explode(F.when(F.col(ls) <= F.col(le), F.sequence(
                         F.trunc(ls, "month"), F.trunc(le, "month"),
                         F.expr("INTERVAL 1 MONTH")))).alias(MONTH))
    rm = right.select(F.col(key).alias("_rkey"), *right_keep,
                      F.col(rs).alias("_rs"), F.col(re_).alias("_re"),
                      F.explode(F.when(F.col(rs) <= F.col(re_), F.sequence(
                          F.trunc(rs, "month"), F.trunc(re_, "month"),
                          F.expr("INTERVAL 1 MONTH")))).alias("_rmonth"))
    joined = lm.join(rm, (F.col(key) == F.col("_rkey")) & (F.col(MONTH) == F.col("_rmonth")))
    first = F.greatest("_ls", "_rs")
    last = F.least("_le", "_re")
    return (joined.filter((first <= last) & (F.col(MONTH) == F.trunc(first, "month")))
                  .select(key, *left_keep, *right_keep,
                          (F.datediff(last, first) + 1).cast("long").alias("shared_days")))


def run_starts(masks: DataFrame, keys: list[str], out_col: str = "run_start") -> DataFrame:
    """First dates of the runs of consecutive covered dates (per ``keys``):
    covered dates whose previous date is not covered.

    Each month's mask is compared with itself shifted by one day and with
    the last day of the previous month's mask (an equi-join on the month,
    one row per key and month on each side)."""
    prev = masks.select(*keys, F.add_months(F.col(MONTH), 1).alias(MONTH),
                        F.call_function("shiftright", F.col(MASK),
                                        F.dayofmonth(F.last_day(F.col(MONTH))) - 1)
                        .bitwiseAND(F.lit(1)).alias("_carry"))
    joined = masks.join(prev, [*keys, MONTH], "left")
    before = F.call_function("shiftleft", F.col(MASK), F.lit(1)).bitwiseOR(
        F.coalesce(F.col("_carry"), F.lit(0)).cast("long"))
    starts = joined.select(*keys, MONTH,
                           F.col(MASK).bitwiseAND(F.bitwise_not(before)).alias(MASK))
    return covered_dates(starts.filter(F.col(MASK) != 0), keys, out_col=out_col)
