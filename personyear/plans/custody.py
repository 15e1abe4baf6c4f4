"""Juvenile justice custody analyses over current admission versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.functions.fiscal import fy_start
from personyear.operators.cleaning import MICROS_PER_DAY, is_negative_spell
from personyear.operators.intervals import (covered_dates, covered_days_per_fy, monthly_masks,
                                            run_starts)
from personyear.operators.running import running
from personyear.operators.timeline import last_point_at_or_before, next_point_after
from personyear.operators.versions import current_versions
from personyear.session import scoped_dir
from personyear.sources.tables import JJ_ADMISSIONS, read_table


def current_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version per admission_id (greatest ingested_at)."""
    return current_versions(read_table(spark, tables_dir, JJ_ADMISSIONS), "admission_id")


def custody_stays(spark: SparkSession, tables_dir: str, require_person: bool = True) -> DataFrame:
    """Current stays, cleaned: a known admission (and person, by default),
    not ending before admission; an open stay ends on its admission.  Adds
    ``ppn``, ``discharged_at`` (the effective discharge) and the covered
    dates ``first_day``/``last_day``."""
    df = current_admissions(spark, tables_dir).filter(F.col("AdmissionDate").isNotNull())
    if require_person:
        df = df.filter(F.col("PPN").isNotNull())
    df = df.filter(~is_negative_spell("AdmissionDate", "DischargeDate"))
    return (df.withColumn("ppn", F.col("PPN"))
              .withColumn("discharged_at", F.coalesce("DischargeDate", "AdmissionDate"))
              .withColumn("first_day", F.to_date("AdmissionDate"))
              .withColumn("last_day", F.to_date("discharged_at")))


def custody_legal_status_by_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions and distinct people per FY of admission and legal status
    (null status reported as 'Unknown')."""
    df = current_admissions(spark, tables_dir).filter(F.col("AdmissionDate").isNotNull())
    return (df.groupBy(fy_start("AdmissionDate").alias("fy_start"),
                       F.coalesce("legal_status", F.lit("Unknown")).alias("legal_status"))
              .agg(F.count("admission_id").alias("n_admissions"),
                   F.count_distinct("PPN").alias("n_persons")))


def approx_stay_length_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile stay length in days (fractional)
    per FY of admission, from a mergeable quantile sketch; the rank error
    is at most ``1 / accuracy`` of the year's stays."""
    df = custody_stays(spark, tables_dir, require_person=False)
    length = (F.timestamp_diff("MICROSECOND", F.col("AdmissionDate"), F.col("discharged_at"))
              / F.lit(float(MICROS_PER_DAY)))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    agg = (df.groupBy(fy_start("AdmissionDate").alias("fy_start"))
             .agg(F.count(F.lit(1)).alias("n_stays"), q.alias("_q")))
    return agg.select("fy_start", "n_stays",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"))


def custody_days_per_person_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct calendar dates in custody per person and FY; overlapping
    stays count each date once."""
    stays = custody_stays(spark, tables_dir)
    return covered_days_per_fy(stays, ["ppn"], "first_day", "last_day", out_col="custody_days")


def centre_daily_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct young people in each centre on each date with anyone.

    Each person's stays at a centre are merged into monthly day masks
    first, so a person with overlapping stays is one row per day."""
    stays = custody_stays(spark, tables_dir)
    masks = monthly_masks(stays, ["centre_code", "ppn"], "first_day", "last_day")
    days = covered_dates(masks, ["centre_code", "ppn"], out_col="day")
    return days.groupBy("centre_code", "day").agg(F.count(F.lit(1)).alias("in_custody"))


def custody_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous custody episodes: a person's stays that overlap or follow
    on the next day, merged transitively.

    An episode is a run of consecutive custody dates.  Run starts come
    from the merged monthly day masks; each stay joins the episode whose
    start is the latest at or before its first day.  No step sorts all of
    one person's stays in one task."""
    stays = custody_stays(spark, tables_dir)
    masks = monthly_masks(stays, ["ppn"], "first_day", "last_day")
    starts = run_starts(masks, ["ppn"], out_col="episode_day")
    placed = last_point_at_or_before(
        stays.select("ppn", "admission_id", "AdmissionDate", "discharged_at", "first_day"),
        starts, "ppn", "first_day", "episode_day", out_col="_episode")
    return (placed.groupBy("ppn", "_episode")
                  .agg(F.min("AdmissionDate").alias("episode_start"),
                       F.max("discharged_at").alias("episode_end"),
                       F.count_distinct("admission_id").alias("n_admissions"))
                  .drop("_episode"))


def custody_readmission_365_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stay, days from discharge to the person's next admission
    strictly after it, and whether that came within 365 days."""
    stays = custody_stays(spark, tables_dir)
    queries = stays.select("admission_id", "ppn", F.col("AdmissionDate").alias("admitted_at"),
                           "discharged_at")
    points = stays.select("ppn", F.col("AdmissionDate").alias("next_admission"))
    found = next_point_after(queries, points, "ppn", "discharged_at", "next_admission",
                             out_col="next_at")
    gap = F.timestamp_diff("MICROSECOND", F.col("discharged_at"), F.col("next_at"))
    days = F.floor(gap / F.lit(MICROS_PER_DAY)).cast("long")
    readmitted = F.coalesce(F.col("next_at") <= F.col("discharged_at") + F.expr("INTERVAL 365 DAYS"),
                            F.lit(False))
    return found.select("admission_id", "ppn", "admitted_at", "discharged_at",
                        days.alias("days_to_next"), readmitted.cast("int").alias("readmitted"))


def custody_episodes_per_person_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Custody episodes per person and FY of their start, and the dates that
    the longest of them covers.  Stays joined by a transfer between centres are
    one episode, so this counts entries into custody, not admissions."""
    days = F.datediff(F.to_date("episode_end"), F.to_date("episode_start")) + 1
    return (custody_episodes(spark, tables_dir)
            .groupBy("ppn", fy_start("episode_start").alias("fy_start"))
            .agg(F.count(F.lit(1)).alias("n_episodes"), F.max(days).cast("long").alias("longest_days")))


def custody_peak_per_centre_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most young people in each centre at any one instant of each year, and the
    first instant with so many.

    A sweep over arrivals and departures: somebody's stays that touch are one, and
    the number present is a running total over the centre's instants.  Those
    present when a year opens count from that instant on."""
    out = scoped_dir(spark, "custody_peak", tables_dir)
    stays = custody_stays(spark, tables_dir).select("centre_code", "ppn", "AdmissionDate", "discharged_at")
    who = ["centre_code", "ppn"]
    until = running(stays, who, ["AdmissionDate"], "discharged_at", "until", f"{out}/stays", F.max, F.greatest, before=True)
    arrivals = until.where("until is null or AdmissionDate > until")
    event = lambda at, step: ["centre_code", F.col(at).alias("at"), F.lit(step).cast("long").alias("step")]
    moves = (arrivals.select(*event("AdmissionDate", 1))
             .unionAll(arrivals.where("until is not null").select(*event("until", -1)))
             .unionAll(stays.groupBy(*who).agg(F.max("discharged_at").alias("last")).select(*event("last", -1))))
    first, last = F.min(fy_start("at")), F.max(fy_start("at"))
    openings = (moves.groupBy("centre_code").agg(first.alias("first"), last.alias("last")).where("last > first")
                .select("centre_code", F.explode(F.sequence(F.col("first") + 1, F.col("last"))).alias("year"))
                .select("centre_code", F.make_date("year", F.lit(7), F.lit(1)).cast("timestamp_ntz").alias("at"),
                        F.lit(0).cast("long").alias("step")))
    # At one instant people arrive first and leave last, as both ends of a stay count.
    counted = running(moves.unionAll(openings).withColumn("turn", -F.col("step")), ["centre_code"], ["at", "turn"], "step", "present",
                      f"{out}/moves")
    return (counted.where("step >= 0 and present > 0").groupBy("centre_code", fy_start("at").cast("int").alias("fy_start"))
            .agg(F.max("present").alias("peak"), F.min_by("at", F.struct(-F.col("present"), "at")).alias("peak_at")))
