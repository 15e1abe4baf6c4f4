"""Streams whose later rows may take back what earlier ones said.

Corrections, withdrawn links and late rows change results that are already
written.  So each job keeps what it knows of every record, in a table split by
ranges of record ids, and a micro-batch rewrites only the ranges it touches under
its own number.  A replayed batch starts from the tables as they were before it,
so stops and restarts neither lose nor double anything, and what is known of
a record doesn't depend on the order in which its rows came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personyear.functions.fiscal import fy_range_filter, fy_start
from personyear.operators.indicators import PERSON, YEAR
from personyear.operators.spells import ANCHOR, spell_years
from personyear.operators.versions import union_all
from personyear.plans.linkage import SHORT
from personyear.plans.outcomes import DAY_FIRST, OUTCOMES, Outcome, prepare
from personyear.session import scoped_dir
from personyear.sources.tables import EXTRACTS, JJ_ADMISSIONS, delivery
from personyear.sources.writers import SNAPSHOT_PREFIX, committed_snapshots, ranged_snapshot_paths, read_ranged_current, rewrite_ranges
from personyear.streaming.jobs import run_stream, stream_source

PERSON_RANGES = 64
OVERDUE_DAYS = 90
_FLAGS = list(SHORT.values())
_COLUMNS = {"start_time": "timestamp_ntz", "end_time": "timestamp_ntz", "start_text": "string", "end_text": "string", "category": "string"}


# --- the four outcomes under corrections and new person keys ------------------------

def _record_stream(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    """All rows of the extracts and of their re-sent keys, in common columns."""
    parts = []
    for code, o in OUTCOMES.items():
        ex = o.extract
        for sent, name, person, loaded, given in ((0, ex.name, ex.person_col, ex.ingested_col, _given(o)),
                                                  (1, f"{ex.name}_rekeyed", PERSON, "ingested_at", {})):
            rest = [(F.col(given[c]) if c in given else F.lit(None)).cast(kind).alias(c) for c, kind in _COLUMNS.items()]
            parts.append(stream_source(spark, tables_dir, name, max_files).select(
                F.lit(code).alias("outcome"), F.lit(sent).alias("sent"), F.col(ex.id_col).alias("id"), F.col(person).alias(PERSON),
                F.col(loaded).alias("loaded"), *rest))
    return union_all(parts)


def _given(outcome: Outcome) -> dict[str, str]:
    """The common columns that an outcome's extract has, and its names for them."""
    ex = outcome.extract
    kind = "text" if ex.text_dates else "time"
    named = {f"start_{kind}": ex.start_col, f"end_{kind}": ex.end_col, "category": outcome.category and "Incident_Category"}
    return {c: name for c, name in named.items() if name}


def _extract_rows(batch: DataFrame, outcome: Outcome) -> DataFrame:
    """An outcome's rows of a batch, under its extract's own column names."""
    ex = outcome.extract
    return batch.where((F.col("outcome") == outcome.code) & (F.col("sent") == 0)).select(
        F.col("id").alias(ex.id_col), F.col(PERSON).alias(ex.person_col), F.col("loaded").alias(ex.ingested_col),
        *[F.col(c).alias(name) for c, name in _given(outcome).items()])


def _record_versions(batch: DataFrame) -> DataFrame:
    """What a batch says of its records: (outcome, id, version, key), a row without
    years for every version or person key that came, and one with the years that a
    version flags.

    All versions are kept: the merge takes the latest anyway, so picking it here
    would only move every row once more."""
    version = F.when(F.col("sent") == 0, F.struct("loaded", F.array().cast("array<int>").alias("years")))
    came = batch.select("outcome", "id", version.alias("version"), F.struct("loaded", "sent", PERSON).alias("key"))
    parts = []
    for code, o in OUTCOMES.items():
        ex = o.extract
        who = F.struct(F.col(ex.id_col).alias("id"), F.col(ex.ingested_col).alias("loaded"), F.col(ex.person_col).alias(PERSON))
        rows = _extract_rows(batch, o).withColumn(ex.person_col, who)
        clean = prepare(rows, o, DAY_FIRST).records
        if o.kind == "event":
            clean, years = clean.where(fy_range_filter(ex.start_col, o.lo, o.hi)), F.array(fy_start(ex.start_col))
        else:
            years = spell_years(ex.start_col, ex.end_col, ANCHOR, o.lo, o.hi)
        parts.append(clean.select(F.lit(code).alias("outcome"), f"{PERSON}.id",
                                  F.struct(f"{PERSON}.loaded", years.alias("years")).alias("version")))
    return came.unionByName(union_all(parts), allowMissingColumns=True)


def _record_range(width: int) -> Column:
    """Ranges of ids, numbered apart for each outcome."""
    number = F.element_at(F.create_map(*[F.lit(v) for n, c in enumerate(OUTCOMES) for v in (c, n)]), F.col("outcome"))
    return number.cast("long") * (1 << 40) + F.floor(F.col("id") / width).cast("long")


def _person_years() -> Column:
    """The person key of a record and the years it flags for that person."""
    return F.struct(f"key.{PERSON}", F.when(F.col(f"key.{PERSON}").isNotNull(), F.col("version.years")).alias("years"))


def _merge_records(rows: DataFrame) -> DataFrame:
    """One row per record from its old row and what a batch says of it.

    ``version`` is the latest one's load time and the years it flags, ``key`` the
    person key loaded last, and ``was`` what the two came to before the batch."""
    return rows.groupBy("outcome", "id").agg(F.max("version").alias("version"), F.max("key").alias("key"),
                                             F.max(F.when(F.col("known"), _person_years())).alias("was")).withColumn("known", F.lit(True))


def correct_outcomes(root: str, width: int = 1_000_000, person_ranges: int = PERSON_RANGES):
    """``foreachBatch`` function that works a batch into ``root/records``, and what
    it changes into ``root/outcomes``: per person and year, the number of records
    behind each flag.  A year goes with its last record."""
    person_range = F.pmod(F.xxhash64(PERSON), F.lit(person_ranges))

    def merge_outcomes(rows: DataFrame) -> DataFrame:
        counted = rows.groupBy(PERSON, YEAR).agg(*[F.sum(f"n_{f}").alias(f"n_{f}") for f in _FLAGS])
        return counted.where(" or ".join(f"n_{f} > 0" for f in _FLAGS)).select(
            PERSON, YEAR, *[(F.col(f"n_{f}") > 0).cast("int").alias(f) for f in _FLAGS], *[f"n_{f}" for f in _FLAGS])

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            news = _record_versions(batch).withColumn("known", F.lit(False))
            touched = [r[0] for r in batch.select(_record_range(width)).distinct().collect()]
            rewrite_ranges(news, f"{root}/records", number, _record_range(width), "id", _merge_records, touched)
        finally:
            batch.unpersist()
        paths = [p for p in ranged_snapshot_paths(spark, f"{root}/records", before=number + 1).values()
                 if f"/{SNAPSHOT_PREFIX}{number}/" in p]
        if not paths:
            return
        changed = spark.read.parquet(*paths).withColumn("now", _person_years()).where("not (now <=> was)")
        now_and_before = F.array(F.struct("now.*", F.lit(1).alias("n")), F.struct("was.*", F.lit(-1).alias("n")))
        moves = changed.select("outcome", F.inline(now_and_before)).select("outcome", PERSON, F.explode("years").alias(YEAR), "n")
        changes = moves.groupBy(PERSON, YEAR).agg(*[F.coalesce(F.sum(F.when(F.col("outcome") == code, F.col("n"))), F.lit(0)).alias(f"n_{short}")
                                                    for code, short in SHORT.items()]).where(" or ".join(f"n_{f} <> 0" for f in _FLAGS))
        changes.persist()  # read for the ranges they touch, then to write those
        try:
            rewrite_ranges(changes, f"{root}/outcomes", number, person_range, PERSON, merge_outcomes)
        finally:
            changes.unpersist()
    return apply


def all_outcomes_corrected_stream(spark: SparkSession, tables_dir: str, trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The table of all outcomes kept current from the extracts and their re-sent
    person keys, all read as streams: a correction or a new key may also take a
    person's year away."""
    names = [n for e in EXTRACTS for n in (e, f"{e}_rekeyed")]
    base = scoped_dir(spark, "outcomes_corrected_stream", "|".join(delivery(spark, tables_dir, n) for n in names))
    run_stream(_record_stream(spark, tables_dir, max_files_per_trigger).writeStream.foreachBatch(correct_outcomes(base))
               .option("checkpointLocation", f"{base}/_checkpoint"), trigger)
    if not ranged_snapshot_paths(spark, f"{base}/outcomes"):
        return spark.createDataFrame([], f"{PERSON} string, {YEAR} int, " + ", ".join(f"{f} int" for f in _FLAGS))
    return read_ranged_current(spark, f"{base}/outcomes").select(PERSON, YEAR, *_FLAGS)


# --- alerts for custody that stays open ----------------------------------------------

def overdue_stretches(versions: DataFrame, days: int = OVERDUE_DAYS) -> DataFrame:
    """When each admission stands without a discharge ``days`` or more after it began.

    ``versions`` has a row per admission and load time.  A version holds from its
    load until the next one's.  Stretches of versions that follow on each other
    without a break are one; those in the future count as long as nothing changes."""
    order = Window.partitionBy("admission_id").orderBy("ingested_at")
    due = F.greatest("ingested_at", F.col("AdmissionDate") + F.expr(f"INTERVAL {int(days)} DAYS"))
    spans = (versions.withColumn("until", F.lead("ingested_at").over(order)).withColumn("due", due)
             .withColumn("overdue", F.expr("DischargeDate is null and AdmissionDate is not null and (until is null or due < until)"))
             .withColumn("goes_on", F.col("overdue") & F.coalesce(F.lag("overdue").over(order), F.lit(False)) & (F.col("due") == F.col("ingested_at")))
             .withColumn("stretch", F.sum((~F.col("goes_on")).cast("int")).over(order)).where("overdue"))
    return spans.groupBy("admission_id", "stretch").agg(
        F.min("due").alias("raised_at"), F.max_by("until", "ingested_at").alias("cleared_at"),
        F.min_by(F.struct("ppn", "centre_code"), "ingested_at").alias("first")).select("admission_id", "raised_at", "cleared_at", "first.*")


def watch_admissions(root: str, days: int = OVERDUE_DAYS, width: int = 1_000_000):
    """``foreachBatch`` function that adds a batch to ``root/versions`` and judges
    the admissions of the ranges it touches anew, into ``root/alerts``.

    An alert is written with its time as soon as it is foreseen, and the latest load
    time in ``root/clock`` says which are due: none needs another row to be raised."""
    where = F.coalesce(F.floor(F.col("admission_id") / width).cast("long"), F.lit(-1).cast("long"))

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("admission_id", "ingested_at", F.col("PPN").alias("ppn"), "centre_code", "AdmissionDate", "DischargeDate")
        rewrite_ranges(rows, f"{root}/versions", number, where, "admission_id", lambda r: r.dropDuplicates(["admission_id", "ingested_at"]))
        paths = {k: p for k, p in ranged_snapshot_paths(spark, f"{root}/versions", before=number + 1).items()
                 if f"/{SNAPSHOT_PREFIX}{number}/" in p}
        if not paths:
            return
        touched = spark.read.parquet(*paths.values())
        rewrite_ranges(overdue_stretches(touched, days), f"{root}/alerts", number, where, "admission_id", lambda r: r,
                       touched=list(paths), keep_old=False)
        earlier = [n for n in committed_snapshots(spark, f"{root}/clock") if n < number]
        clock = touched.select(F.max("ingested_at").alias("now"))
        if earlier:
            clock = clock.unionAll(spark.read.parquet(f"{root}/clock/{SNAPSHOT_PREFIX}{earlier[-1]}")).select(F.max("now").alias("now"))
        clock.coalesce(1).write.mode("overwrite").parquet(f"{root}/clock/{SNAPSHOT_PREFIX}{number}")
    return apply


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised up to the clock's time, open and cleared ones."""
    clocks = committed_snapshots(spark, f"{root}/clock")
    if not clocks or not ranged_snapshot_paths(spark, f"{root}/alerts"):
        return spark.createDataFrame([], "admission_id long, raised_at timestamp_ntz, cleared_at timestamp_ntz, ppn string, centre_code string")
    clock = spark.read.parquet(f"{root}/clock/{SNAPSHOT_PREFIX}{clocks[-1]}")
    alerts = read_ranged_current(spark, f"{root}/alerts")
    return alerts.where(F.col("raised_at") <= clock.select("now").scalar())


def custody_overdue_alerts_stream(spark: SparkSession, tables_dir: str, trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for custody admissions without a discharge after 90 days, raised and
    cleared as the admissions stream tells; late rows may withdraw one."""
    base = scoped_dir(spark, "custody_overdue_stream", delivery(spark, tables_dir, JJ_ADMISSIONS))
    run_stream(stream_source(spark, tables_dir, JJ_ADMISSIONS, max_files_per_trigger).writeStream.foreachBatch(watch_admissions(base))
               .option("checkpointLocation", f"{base}/_checkpoint"), trigger)
    return read_alerts(spark, base)
