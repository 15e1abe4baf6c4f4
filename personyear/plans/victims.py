"""Police victim report analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personyear.functions.fiscal import fy_range_filter, fy_start
from personyear.functions.text import (DV_CATEGORY, mentions_children_present, normalize_label,
                                       normalize_label_py)
from personyear.operators.timeline import count_in_trailing_window
from personyear.operators.versions import current_versions
from personyear.sources.tables import VICTIM_REPORTS, read_table

DV_WINDOW = (2010, 2018)


def qualifying_reports(df: DataFrame) -> DataFrame:
    """Reports of the counted category with a known date."""
    return df.filter((F.col("Incident_Category") == F.lit(DV_CATEGORY))
                     & F.col("Event_Reported_date").isNotNull())


def current_dv_reports(spark: SparkSession, tables_dir: str,
                       columns: list[str] | None = None) -> DataFrame:
    """Current version of each report, kept when it qualifies.  The version
    pick comes first: a report whose latest version changed category no
    longer counts."""
    cols = columns or ["report_id", "ppn", "Event_Reported_date", "Incident_Category",
                       "ingested_at"]
    df = read_table(spark, tables_dir, VICTIM_REPORTS, cols)
    return qualifying_reports(current_versions(df, "report_id"))


def category_counts_by_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct reports per incident category (as stored) and FY."""
    df = read_table(spark, tables_dir, VICTIM_REPORTS,
                    ["report_id", "Incident_Category", "Event_Reported_date"])
    return (df.filter(F.col("Event_Reported_date").isNotNull())
              .groupBy(F.col("Incident_Category").alias("category"),
                       fy_start("Event_Reported_date").alias("fy_start"))
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("report_id").alias("n_reports")))


def category_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings that mean the counted category but do not match
    it exactly (case, spacing, dash or Unicode variants), with row counts.

    Rows are first reduced to one per distinct spelling; the Unicode
    normalization then runs on that short list only.
    """
    df = read_table(spark, tables_dir, VICTIM_REPORTS, ["Incident_Category"])
    per_value = (df.filter(F.col("Incident_Category").isNotNull())
                   .groupBy(F.col("Incident_Category").alias("category"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))
    target = normalize_label_py(DV_CATEGORY)
    return per_value.filter((F.col("category") != F.lit(DV_CATEGORY))
                            & (normalize_label(F.col("category")) == F.lit(target)))


def top_person_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` person keys with the most victim report rows, with their
    share of all rows.  Ranking is a top-k (per-partition heaps merged),
    not a global sort."""
    df = read_table(spark, tables_dir, VICTIM_REPORTS, ["ppn"])
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.filter(F.col("ppn").isNotNull()).groupBy("ppn").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("ppn").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("ppn").asc()))
    return top.select(rank.cast("int").alias("rank"), "ppn", "n_rows",
                      (F.col("n_rows") / total).cast("double").alias("share"))


def dv_reports_children_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current qualifying reports whose narrative says children were
    present, with the person and FY."""
    df = read_table(spark, tables_dir, VICTIM_REPORTS,
                    ["report_id", "ppn", "Event_Reported_date", "Incident_Category", "narrative", "ingested_at"])
    # The narrative is read before the version pick, so its text isn't shuffled.
    df = df.withColumn("children_present", mentions_children_present("narrative")).drop("narrative")
    return (qualifying_reports(current_versions(df, "report_id")).filter("children_present")
              .select("report_id", "ppn", fy_start("Event_Reported_date").alias("fy_start")))


def dv_reports_per_person_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current qualifying reports per person and FY 2010-2018."""
    lo, hi = DV_WINDOW
    df = current_dv_reports(spark, tables_dir)
    return (df.filter(fy_range_filter("Event_Reported_date", lo, hi))
              .groupBy("ppn", fy_start("Event_Reported_date").alias("fy_start"))
              .agg(F.count("report_id").alias("n_reports")))


def repeat_victimisation_365_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each current qualifying report, the person's other such reports
    in the 365 days before it (same-instant reports excluded); a repeat
    victim has two or more."""
    df = current_dv_reports(spark, tables_dir).filter(F.col("ppn").isNotNull())
    counted = count_in_trailing_window(
        df.select("report_id", "ppn", F.col("Event_Reported_date").alias("reported_at")),
        "ppn", "reported_at", 365, row_id="report_id", out_col="prior_365d")
    return counted.select("report_id", "ppn", "reported_at", "prior_365d",
                          (F.col("prior_365d") >= 2).cast("int").alias("repeat_victim"))
