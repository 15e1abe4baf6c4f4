"""What changed person keys do to the outcomes.

The linkage unit merges and corrects person keys after an extract was
loaded.  ``person_key_crosswalk`` lists key changes with their dates; each
extract's ``_rekeyed`` table sends the keys of single records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.operators.indicators import PERSON, YEAR
from personyear.operators.versions import union_all
from personyear.plans.linkage import SHORT, person_year_flags
from personyear.plans.outcomes import DAY_FIRST, OUTCOMES, Outcome, pairs_of, prepare
from personyear.session import scoped_dir
from personyear.sources.tables import read_table


def resolve_key_changes(changes: DataFrame, work_dir: str) -> DataFrame:
    """(old_ppn, new_ppn): each changed key with the key it ends at.

    A change is followed by the next later change of its new key, so chains
    follow the dates and never circle.  Every round doubles the steps that
    each change has followed; rounds grow with the logarithm of the longest
    chain.  Each is written to ``work_dir``, which cuts the lineage.
    """
    spark = changes.sparkSession
    steps = changes.groupBy("old_ppn", "changed_at").agg(F.min("new_ppn").alias("new_ppn"))
    # One row per key: the join below can't multiply rows of a key that many others change to.
    later = steps.groupBy(F.col("old_ppn").alias("new_ppn")).agg(F.array_sort(F.collect_list("changed_at")).alias("_times"))
    follow = F.get(F.filter("_times", lambda t: t > F.col("changed_at")), F.lit(0))
    now = steps.join(later, "new_ppn", "left").select("old_ppn", "changed_at", "new_ppn", follow.alias("next_at"))
    turn = 0
    while True:
        path = f"{work_dir}/followed_{turn}"
        now.write.mode("overwrite").parquet(path)
        now = spark.read.parquet(path)
        if now.where("next_at is not null").isEmpty():
            break
        ahead = now.select(F.col("old_ppn").alias("_key"), F.col("changed_at").alias("_at"),
                           F.col("new_ppn").alias("_new"), F.col("next_at").alias("_next"))
        now = now.join(ahead, (now["new_ppn"] == ahead["_key"]) & (now["next_at"] == ahead["_at"]), "left").select(
            "old_ppn", "changed_at", F.coalesce("_new", "new_ppn").alias("new_ppn"), F.col("_next").alias("next_at"))
        turn += 1
    return now.groupBy("old_ppn").agg(F.min_by("new_ppn", "changed_at").alias("new_ppn"))


def all_outcomes_relinked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four outcome flags per person and year under the keys persons end
    at.  Writes the resolved crosswalk.

    A row's outcome doesn't depend on other rows, so keys are replaced on the
    flagged person-years, not on the much larger extracts."""
    out = scoped_dir(spark, "relinked", tables_dir)
    path = f"{out}/resolved_crosswalk"
    resolve_key_changes(read_table(spark, tables_dir, "person_key_crosswalk"), out).write.mode("overwrite").parquet(path)
    resolved = spark.read.parquet(path).withColumnRenamed("old_ppn", PERSON)
    flags = person_year_flags(spark, tables_dir).join(resolved, PERSON, "left")
    return (flags.groupBy(F.coalesce("new_ppn", PERSON).alias(PERSON), F.col(YEAR).cast("int").alias(YEAR))
            .agg(*[F.max(short).alias(short) for short in SHORT.values()]))


def rekeyed_records(spark: SparkSession, tables_dir: str, outcome: Outcome) -> DataFrame:
    """Records of an outcome's extract whose first and last person key differ:
    id, ``old_ppn``, ``new_ppn`` and, as ``record``, what its indicator reads of
    the extract's current version.  One shuffle by record id."""
    ex = outcome.extract
    read = [c for c in (ex.start_col, ex.end_col, outcome.category and "Incident_Category") if c]
    own = read_table(spark, tables_dir, ex.name).select(
        F.col(ex.id_col).alias("id"), F.col(ex.person_col).alias(PERSON), F.col(ex.ingested_col).alias("loaded"),
        F.lit(0).alias("sent"), F.struct(*read).alias("record"))
    again = read_table(spark, tables_dir, f"{ex.name}_rekeyed").select(
        F.col(ex.id_col).alias("id"), PERSON, F.col("ingested_at").alias("loaded"), F.lit(1).alias("sent"))
    key, order = F.struct(PERSON), F.struct("loaded", "sent")  # a null key counts, so it is wrapped
    records = own.unionByName(again, allowMissingColumns=True).groupBy("id").agg(
        F.min_by(key, order).alias("_first"), F.max_by(key, order).alias("_last"), F.min("sent").alias("_sent"),
        F.max_by("record", F.when(F.col("sent") == 0, F.col("loaded"))).alias("record"))
    return records.where("_sent = 0 and not (_first.ppn <=> _last.ppn)").select(
        "id", F.col("_first.ppn").alias("old_ppn"), F.col("_last.ppn").alias("new_ppn"), "record")


def person_key_linkage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that moved from one person key to another, counted per extract
    and pair of keys, and how many of them flag a year by themselves."""
    out = scoped_dir(spark, "rekeyed_records", tables_dir)
    counts = []
    for outcome in OUTCOMES.values():
        path = f"{out}/{outcome.extract.name}"
        rekeyed_records(spark, tables_dir, outcome).write.mode("overwrite").parquet(path)
        changed = spark.read.parquet(path)
        moved = F.struct("id", "old_ppn", "new_ppn")  # stands in for the person, and so passes through
        rows = changed.select(moved.alias(outcome.extract.person_col), "record.*")
        flagged = pairs_of(prepare(rows, outcome, DAY_FIRST), lo=outcome.lo, hi=outcome.hi, distinct=False)
        flagged = flagged.select(f"{PERSON}.*").distinct()
        counts.append(changed.select("old_ppn", "new_ppn", F.lit(1).alias("n"), F.lit(0).alias("f"))
                      .unionAll(flagged.select("old_ppn", "new_ppn", F.lit(0), F.lit(1)))
                      .groupBy(F.lit(outcome.extract.name).alias("table_name"), "old_ppn", "new_ppn")
                      .agg(F.sum("n").alias("n_records"), F.sum("f").alias("n_flagged")))
    return union_all(counts)
