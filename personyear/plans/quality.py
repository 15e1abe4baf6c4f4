"""Run reports on the raw extracts: failed checks, late loads, corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personyear.functions.dates import parse_date
from personyear.functions.fiscal import fy_start
from personyear.operators.versions import distinct_versions, union_all, version_changes
from personyear.plans.outcomes import DAY_FIRST
from personyear.sources.tables import EXTRACTS, Extract, read_table

LATE_AFTER_DAYS = 90


def usable(ex: Extract, column: str) -> Column:
    """A record date that can be used: non-null, and for text dates a real
    day-first date after trimming (null tokens are not usable)."""
    if ex.text_dates:
        return parse_date(column, DAY_FIRST).isNotNull()
    return F.col(column).isNotNull()


def record_date(ex: Extract, column: str) -> Column:
    """The record date as a timestamp (text dates read day-first)."""
    if ex.text_dates:
        return parse_date(column, DAY_FIRST).cast("timestamp_ntz")
    return F.col(column)


def _table_checks(spark: SparkSession, tables_dir: str, ex: Extract) -> DataFrame:
    """Failed-check counts of one extract, as (table_name, check_name,
    n_rows).  Rows are reduced to id, load time and a flag per check before
    the one shuffle, by id; rows equal in id and load time are copies."""
    failed = {"null_person": F.col(ex.person_col).isNull(), "null_start": ~usable(ex, ex.start_col)}
    if ex.end_col:
        both = usable(ex, ex.start_col) & usable(ex, ex.end_col)
        failed["null_end"] = ~usable(ex, ex.end_col)
        failed["negative_spell"] = both & (record_date(ex, ex.end_col) < record_date(ex, ex.start_col))
    rows = read_table(spark, tables_dir, ex.name).select(
        F.col(ex.id_col).alias("_id"), F.col(ex.ingested_col).alias("_loaded"),
        *[F.when(cond, 1).otherwise(0).alias(name) for name, cond in failed.items()]).repartition("_id")
    versions = rows.groupBy("_id", "_loaded").agg(
        F.count(F.lit(1)).alias("_m"), *[F.sum(name).alias(name) for name in failed])
    latest = F.max("_loaded").over(Window.partitionBy("_id"))
    versions = (versions.withColumn("exact_copy", F.col("_m") - 1)
                .withColumn("superseded", F.when(F.col("_loaded") < latest, F.col("_m")).otherwise(0)))
    names = ["exact_copy", "superseded", *failed]
    sums = versions.agg(*[F.sum(name).alias(name) for name in names])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(ex.name).alias("table_name"), F.lit(name).alias("check_name"),
                 F.coalesce(F.col(name), F.lit(0)).cast("long").alias("n_rows"))
        for name in names])).alias("_c")).select("_c.*")


def extract_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each applicable check in each extract, zeros included."""
    return union_all([_table_checks(spark, tables_dir, ex) for ex in EXTRACTS.values()])


def late_arrivals_by_fy(spark: SparkSession, tables_dir: str,
                        late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Share of record versions loaded more than ``late_after_days`` after
    the record's own date, per extract and FY of that date."""
    frames = []
    for ex in EXTRACTS.values():
        df = distinct_versions(read_table(spark, tables_dir, ex.name,
                                          [ex.id_col, ex.ingested_col, ex.start_col]), ex.id_col)
        d = record_date(ex, ex.start_col)
        late = F.col(ex.ingested_col) > d + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
        frames.append(df.filter(d.isNotNull()).select(
            F.lit(ex.name).alias("table_name"), fy_start(d).alias("fy_start"),
            late.cast("int").alias("_late")))
    per = union_all(frames).groupBy("table_name", "fy_start").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("_late").cast("long").alias("n_late"))
    return per.withColumn("late_share", (F.col("n_late") / F.col("n_versions")).cast("double"))


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with several versions, when they loaded and which fields
    changed between versions."""
    return union_all([version_changes(read_table(spark, tables_dir, ex.name), ex.id_col, ex.name,
                                      ex.ingested_col)
                      for ex in EXTRACTS.values()])


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each spell indicator sets aside, by reason, for the run report
    published with the indicator files: (outcome, reason, n_rows)."""
    from personyear.plans.outcomes import (HOMELESSNESS, JUVENILE_JUSTICE, SCHOOL_SUSPENSION,
                                           prepared_outcome)
    frames = []
    for o in (HOMELESSNESS, JUVENILE_JUSTICE, SCHOOL_SUSPENSION):
        held = prepared_outcome(spark, tables_dir, o).quarantine
        frames.append(held.groupBy(F.lit(o.code).alias("outcome"), "reason")
                          .agg(F.count(F.lit(1)).alias("n_rows")))
    return union_all(frames)
