"""Homelessness support and school suspension analyses."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.functions.dates import parse_date
from personyear.functions.fiscal import fy_start
from personyear.operators.cleaning import is_negative_spell
from personyear.operators.intervals import covered_days_per_fy, shared_days
from personyear.operators.spells import OVERLAP, expand_spell_years
from personyear.operators.versions import current_versions
from personyear.plans.custody import custody_stays
from personyear.plans.outcomes import DAY_FIRST
from personyear.sources.tables import HOMELESS_SUPPORT, SCHOOL_SUSPENSIONS, read_table

# Reporting dates: open support periods count up to these days.
CASELOAD_OPEN_UNTIL = date(2021, 6, 30)
OPEN_PERIODS_AS_OF = date(2020, 6, 30)
SUPPORT_DAYS_AS_OF = date(2021, 6, 30)


# --- homelessness support ---------------------------------------------------

def current_support_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version per support period, minus periods ending before
    they start."""
    df = current_versions(read_table(spark, tables_dir, HOMELESS_SUPPORT), "support_period_id")
    return df.filter(~is_negative_spell("Initial_SP_Start", "Latest_SP_Finished"))


def support_day_span(df: DataFrame, open_until: date) -> DataFrame:
    """Adds the covered dates ``first_day``/``last_day``; an open period
    runs to ``open_until``."""
    return (df.withColumn("first_day", F.to_date("Initial_SP_Start"))
              .withColumn("last_day", F.coalesce(F.to_date("Latest_SP_Finished"),
                                                 F.lit(open_until))))


def agency_clients_per_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support periods and distinct clients active per agency and FY."""
    periods = support_day_span(current_support_periods(spark, tables_dir), CASELOAD_OPEN_UNTIL)
    active = expand_spell_years(periods.filter(F.col("first_day") <= F.col("last_day")),
                                "first_day", "last_day", OVERLAP, year_col="fy_start")
    return (active.groupBy("agency_id", "fy_start")
                  .agg(F.count("support_period_id").alias("n_periods"),
                       F.count_distinct("ppn").alias("n_clients")))


def open_support_periods_as_of(spark: SparkSession, tables_dir: str,
                               as_of: date = OPEN_PERIODS_AS_OF) -> DataFrame:
    """Support periods open on ``as_of``, with days open so far."""
    df = current_support_periods(spark, tables_dir)
    started = F.to_date("Initial_SP_Start")
    is_open = (started <= F.lit(as_of)) & (
        F.col("Latest_SP_Finished").isNull() | (F.to_date("Latest_SP_Finished") >= F.lit(as_of)))
    return df.filter(is_open).select(
        "support_period_id", "ppn", "agency_id", started.alias("started"),
        F.datediff(F.lit(as_of), started).cast("long").alias("days_open"))


def support_days_per_person_fy(spark: SparkSession, tables_dir: str,
                               as_of: date = SUPPORT_DAYS_AS_OF) -> DataFrame:
    """Distinct dates in support per person and FY; open periods count up to
    ``as_of``; overlapping periods count each date once."""
    df = current_support_periods(spark, tables_dir).filter(F.col("ppn").isNotNull())
    spans = support_day_span(df, as_of)
    return covered_days_per_fy(spans, ["ppn"], "first_day", "last_day", out_col="support_days")


def support_during_custody(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support periods and custody stays of the same person sharing at least
    one date, with the number of shared dates."""
    periods = current_support_periods(spark, tables_dir).filter(
        F.col("ppn").isNotNull() & F.col("Initial_SP_Start").isNotNull())
    periods = support_day_span(periods, CASELOAD_OPEN_UNTIL)
    stays = custody_stays(spark, tables_dir)
    pairs = shared_days(periods, stays, "ppn", ("first_day", "last_day"),
                        ("first_day", "last_day"), ["support_period_id"], ["admission_id"])
    return pairs.select("support_period_id", "admission_id", "ppn",
                        F.col("shared_days").alias("overlap_days"))


# --- school suspensions -----------------------------------------------------

def current_suspensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version per suspension with day-first dates parsed
    (``from_date``/``to_date``; null when missing or invalid)."""
    df = current_versions(read_table(spark, tables_dir, SCHOOL_SUSPENSIONS), "suspension_id")
    return (df.withColumn("from_date", parse_date("SUSPENSION_FROM_DATE", DAY_FIRST))
              .withColumn("to_date", parse_date("SUSPENSION_TO_DATE", DAY_FIRST)))


def suspensions_per_school_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspensions, distinct students and long suspensions per school and
    FY of the first day."""
    df = current_suspensions(spark, tables_dir).filter(F.col("from_date").isNotNull())
    return (df.groupBy("school_id", fy_start("from_date").alias("fy_start"))
              .agg(F.count("suspension_id").alias("n_suspensions"),
                   F.count_distinct("ppn").alias("n_students"),
                   F.count(F.when(F.col("suspension_type") == "Long",
                                           F.col("suspension_id"))).alias("n_long")))


def suspension_days_per_student_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct calendar dates under suspension per student and FY."""
    df = current_suspensions(spark, tables_dir).filter(
        F.col("ppn").isNotNull() & F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
        & (F.col("to_date") >= F.col("from_date")))
    return covered_days_per_fy(df, ["ppn"], "from_date", "to_date", out_col="suspended_days")


# --- breaks in reporting ------------------------------------------------------

BREAK_MONTHS = (date(2013, 7, 1), 84)


def find_breaks(counts: np.ndarray, near: float = 1e-9) -> list[int]:
    """Where a series of counts changes level: the starts of all runs but the first.

    A run costs twice its log-likelihood ratio against its own mean, a break twice
    the logarithm of the series' length.  Of splits as cheap as the cheapest (within
    ``near``), the one with the fewest breaks counts, then the one that breaks first."""
    n, each = len(counts), 2 * math.log(len(counts))
    total = np.concatenate([[0], np.cumsum(counts)])
    own = np.concatenate([[0], np.cumsum(counts * np.log(np.maximum(counts, 1)))])
    a, b = np.triu_indices(n + 1, 1)
    x = (total[b] - total[a]).astype(float)
    run = np.full((n + 1, n + 1), np.inf)  # the cost of a run from a until before b
    run[a, b] = 2 * (own[b] - own[a] - x * np.log(np.maximum(x, 1) / (b - a)))
    rest = [run[:, n]]  # the least cost from each month on, by number of breaks
    while len(rest) < n and len(rest) * each <= min(r[0] for r in rest) + near:
        rest.append((run[:, 1:] + each + rest[-1][None, 1:]).min(axis=1))
    least = min(r[0] for r in rest) + near
    left = next(k for k, r in enumerate(rest) if r[0] <= least)
    breaks, at, spent = [], 0, 0.0
    while left:
        left -= 1
        to = next(b for b in range(at + 1, n) if spent + run[at, b] + each + rest[left][b] <= least)
        spent += run[at, to] + each
        breaks.append(to)
        at = to
    return breaks


def agency_reporting_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which an agency's number of new support periods changed level.

    Spark counts the periods per agency and month; what is searched for breaks is
    one row of 84 counts per agency."""
    opens, n = BREAK_MONTHS
    month = (F.year("Initial_SP_Start") - opens.year) * 12 + F.month("Initial_SP_Start") - opens.month
    periods = current_versions(read_table(spark, tables_dir, HOMELESS_SUPPORT), "support_period_id")  # whenever they end
    counts = (periods.groupBy("agency_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("month").between(0, n - 1)).groupBy("agency_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("n"))
              .select("agency_id", F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda m: F.coalesce(F.try_element_at("n", m), F.lit(0))).alias("n")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for agency, series in zip(batch["agency_id"], batch["n"]):
                cuts = [0, *find_breaks(np.asarray(series)), n]
                means = [float(np.mean(series[a:b])) for a, b in zip(cuts, cuts[1:])]
                rows += [(agency, at, *pair) for at, pair in zip(cuts[1:-1], zip(means, means[1:]))]
            yield pd.DataFrame(rows, columns=["agency_id", "month", "mean_before", "mean_after"])

    found = counts.mapInPandas(search, "agency_id long, month int, mean_before double, mean_after double")
    return found.select("agency_id", F.add_months(F.lit(opens), F.col("month")).alias("break_month"), "mean_before", "mean_after")
