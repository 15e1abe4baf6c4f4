"""Structured Streaming jobs over extracts that keep arriving.

Sources are file streams over the extract's Parquet files; each job keeps
its progress (offsets, state, sink log) in a checkpoint folder under the
shared output folder, so a stopped job resumes where it left off without
losing or doubling rows.  Each job processes everything available
(``availableNow``) and returns the written table; pass another ``trigger``
(such as ``{"processingTime": "1 minute"}``) to keep it running.

* Indicators are monotone sets of (person, year) pairs: a streaming
  ``dropDuplicates`` on the pair emits each new pair once, as its wide row,
  into an exactly-once file sink.  Late rows (years after their event) add
  their pair whenever they arrive; no watermark is needed because the
  state is bounded by the number of distinct pairs, not by rows.
* The current-version table is upserted per micro-batch: the table is
  split into ranges of record ids, and a batch merges its latest version
  per id into only the ranges it touches, written under its batch id - so
  a replayed batch rewrites the same folders (idempotent), an older
  version never replaces a newer, and a batch costs what it touches rather
  than the whole table.
* Load volumes keep each batch's distinct versions by load month, and a batch
  recounts only the months it touches; nothing is held in streaming state.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.functions.fiscal import flag_name, fy_range_filter, fy_start, window_years
from personyear.operators.indicators import PERSON, YEAR
from personyear.operators.spells import ANCHOR, spell_years
from personyear.operators.versions import union_all
from personyear.functions.dates import DATE_FORMATS, resolve_formats
from personyear.plans.outcomes import (DOMESTIC_VIOLENCE, HOMELESSNESS, JUVENILE_JUSTICE,
                                       SCHOOL_SUSPENSION, Outcome, prepare)
from personyear.session import scoped_dir
from personyear.sources.writers import read_ranged_current, upsert_ranged_current
from personyear.sources.tables import EXTRACTS, VICTIM_REPORTS, delivery, table_path


def stream_source(spark: SparkSession, tables_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """An extract read as a file stream, with the schema of its files.

    The extract may be one Parquet file or a folder of them; new files
    dropped into the folder are picked up as they arrive.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        # A single file: a one-file glob (the file stream source lists
        # folders or globs, not bare files).
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_stream(query, trigger: dict | None):
    """Start a stream writer with the trigger (default: all available, then
    stop).  A bounded run is awaited; a continuing one (for example
    ``{"processingTime": "1 minute"}``) is left running once the input
    present at start has been processed, and is listed in
    ``spark.streams.active``."""
    trigger = trigger or {"availableNow": True}
    q = query.trigger(**trigger).start()
    if "availableNow" in trigger or "once" in trigger:
        q.awaitTermination()
    else:
        q.processAllAvailable()
    return q


def _wide_rows(pairs: DataFrame, prefix: str, lo: int, hi: int) -> DataFrame:
    flags = [(F.col(YEAR) == F.lit(v)).cast("int").alias(flag_name(prefix, v))
             for v in window_years(lo, hi)]
    return pairs.select(F.col(PERSON), *flags)


def stream_indicator(events: DataFrame, outcome: Outcome, out_path: str, checkpoint: str,
                     trigger: dict | None = None, held_path: str | None = None,
                     held_checkpoint: str | None = None,
                     date_format: str | dict = "dd/MM/yyyy"):
    """Keep the wide indicator of ``outcome`` at ``out_path`` current as
    rows of its extract stream in.  Rows set aside by the outcome's
    cleaning go to ``held_path`` through a second query.  Text dates are
    read with ``date_format`` (a stream cannot be scanned ahead to choose
    one)."""
    prep = prepare(events, outcome, date_format=date_format)
    ex = outcome.extract
    lo, hi = outcome.lo, outcome.hi
    if outcome.kind == "event":
        rows = prep.records.filter(fy_range_filter(ex.start_col, lo, hi))
        pairs = rows.select(F.col(PERSON), fy_start(ex.start_col).alias(YEAR))
    else:
        pairs = prep.records.select(PERSON, F.explode(spell_years(
            ex.start_col, ex.end_col, ANCHOR, lo, hi)).alias(YEAR))
    new_pairs = pairs.dropDuplicates([PERSON, YEAR])
    writer = (_wide_rows(new_pairs, outcome.code, lo, hi).writeStream
              .format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    queries = [run_stream(writer, trigger)]
    if held_path and prep.quarantine is not None:
        held = (prep.quarantine.writeStream.format("parquet").outputMode("append")
                .option("path", held_path).option("checkpointLocation", held_checkpoint))
        queries.append(run_stream(held, trigger))
    return queries


def domestic_violence_indicator_stream(spark: SparkSession, tables_dir: str,
                                       trigger: dict | None = None) -> DataFrame:
    """Domestic violence indicator kept current from the victim report
    stream; very late rows still add their year."""
    base = scoped_dir(spark, "dv_indicator_stream", delivery(spark, tables_dir, VICTIM_REPORTS))
    stream_indicator(stream_source(spark, tables_dir, VICTIM_REPORTS), DOMESTIC_VIOLENCE,
                     f"{base}/indicator", f"{base}/_checkpoint", trigger)
    return spark.read.parquet(f"{base}/indicator")


def juvenile_justice_indicator_stream(spark: SparkSession, tables_dir: str,
                                      trigger: dict | None = None) -> DataFrame:
    """Custody indicator kept current from the admissions stream (every
    row counts, so corrections can only add years); admissions without a
    date are streamed to a quarantine table."""
    base = scoped_dir(spark, "jj_indicator_stream", delivery(spark, tables_dir, JUVENILE_JUSTICE.extract.name))
    stream_indicator(stream_source(spark, tables_dir, JUVENILE_JUSTICE.extract.name),
                     JUVENILE_JUSTICE, f"{base}/indicator", f"{base}/_checkpoint", trigger,
                     held_path=f"{base}/quarantine", held_checkpoint=f"{base}/_checkpoint_held")
    return spark.read.parquet(f"{base}/indicator")


def homelessness_service_indicator_stream(spark: SparkSession, tables_dir: str,
                                          trigger: dict | None = None) -> DataFrame:
    """Homelessness indicator (anchor rule) kept current from the support
    period stream; periods with a null bound go to a quarantine table."""
    base = scoped_dir(spark, "hs_indicator_stream", delivery(spark, tables_dir, HOMELESSNESS.extract.name))
    stream_indicator(stream_source(spark, tables_dir, HOMELESSNESS.extract.name), HOMELESSNESS,
                     f"{base}/indicator", f"{base}/_checkpoint", trigger,
                     held_path=f"{base}/quarantine", held_checkpoint=f"{base}/_checkpoint_held")
    return spark.read.parquet(f"{base}/indicator")


def school_suspension_indicator_stream(spark: SparkSession, tables_dir: str,
                                       trigger: dict | None = None) -> DataFrame:
    """Suspension indicator (anchor rule) kept current from the suspension
    stream.  The text-date format is chosen once, from the files present
    when the stream starts (the candidate parsing most values), and then
    kept; rows with a missing or invalid date go to a quarantine table."""
    name = SCHOOL_SUSPENSION.extract.name
    ex = SCHOOL_SUSPENSION.extract
    present = spark.read.parquet(table_path(tables_dir, name))
    formats = resolve_formats(present, [ex.start_col, ex.end_col], None, DATE_FORMATS)
    base = scoped_dir(spark, "sus_indicator_stream", delivery(spark, tables_dir, name))
    stream_indicator(stream_source(spark, tables_dir, name), SCHOOL_SUSPENSION,
                     f"{base}/indicator", f"{base}/_checkpoint", trigger,
                     held_path=f"{base}/quarantine", held_checkpoint=f"{base}/_checkpoint_held",
                     date_format=formats)
    return spark.read.parquet(f"{base}/indicator")


# --- upserted current table ------------------------------------------------

def upsert_batch(root: str, id_col: str, ts_col: str = "ingested_at",
                 width: int = 1_000_000) -> Callable:
    """``foreachBatch`` function merging each micro-batch into the current
    table under ``root`` as batch ``batch_id``; only the id ranges the
    batch touches are rewritten, and a replayed batch rewrites its own
    folders (latest ``ts_col`` per id wins)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_ranged_current(batch, root, id_col, batch_id, ts_col, width)
    return apply


def victim_reports_stream_current(spark: SparkSession, tables_dir: str,
                                  trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None,
                                  range_width: int = 1_000_000) -> DataFrame:
    """Current victim report table maintained from the extract stream by
    upserting each batch on report_id."""
    ex = EXTRACTS[VICTIM_REPORTS]
    # The folder name carries the table layout (id ranges), so progress
    # saved in another layout is never resumed into this one.
    base = scoped_dir(spark, "victim_reports_stream_current_manifest", delivery(spark, tables_dir, VICTIM_REPORTS))
    src = stream_source(spark, tables_dir, VICTIM_REPORTS, max_files_per_trigger)
    writer = (src.writeStream.foreachBatch(upsert_batch(f"{base}/table", ex.id_col,
                                                        width=range_width))
              .option("checkpointLocation", f"{base}/_checkpoint"))
    run_stream(writer, trigger)
    return read_ranged_current(spark, f"{base}/table")


# --- load volumes ------------------------------------------------------------

def count_load_days(root: str) -> Callable:
    """``foreachBatch`` function adding a micro-batch's versions to
    ``root/versions`` by load month, and counting the days of those months anew
    into ``root/days``.  A replayed batch rewrites its own folders."""
    month = F.coalesce(F.year("load_date") * 100 + F.month("load_date"), F.lit(0))
    version = ["load_month", "table_name", "load_date", "record_id", "ingested_at"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("load_month", month)
        months = [r[0] for r in rows.select("load_month").distinct().collect()]
        if not months:
            return
        (rows.groupBy(*version).agg(F.count(F.lit(1)).alias("n")).withColumn("batch", F.lit(batch_id))
         .repartition("load_month", F.pmod(F.xxhash64("record_id"), F.lit(8)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_month", "batch").parquet(f"{root}/versions"))
        held = spark.read.option("basePath", f"{root}/versions").parquet(
            *[f"{root}/versions/load_month={m}" for m in months])
        (held.groupBy(*version).agg(F.sum("n").alias("n"))
         .groupBy("load_month", "table_name", "load_date")
         .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")).repartition("load_month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_month").parquet(f"{root}/days"))
    return apply


def load_volume_by_day_stream(spark: SparkSession, tables_dir: str,
                              trigger: dict | None = None) -> DataFrame:
    """Rows and distinct versions loaded per extract and load day, kept
    current from the four extract streams."""
    base = scoped_dir(spark, "load_volume_by_month_stream", "|".join(delivery(spark, tables_dir, e) for e in EXTRACTS))
    rows = union_all([
        stream_source(spark, tables_dir, ex.name).select(
            F.lit(ex.name).alias("table_name"), F.to_date(ex.ingested_col).alias("load_date"),
            F.col(ex.id_col).cast("long").alias("record_id"), F.col(ex.ingested_col).alias("ingested_at"))
        for ex in EXTRACTS.values()])
    run_stream(rows.writeStream.foreachBatch(count_load_days(base)).option("checkpointLocation", f"{base}/_checkpoint"), trigger)
    return spark.read.parquet(f"{base}/days").select("table_name", "load_date", "n_rows", "n_versions")


__all__ = ["stream_source", "stream_indicator", "domestic_violence_indicator_stream",
           "juvenile_justice_indicator_stream", "homelessness_service_indicator_stream",
           "school_suspension_indicator_stream", "victim_reports_stream_current",
           "load_volume_by_day_stream", "upsert_batch"]
