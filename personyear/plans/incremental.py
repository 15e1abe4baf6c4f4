"""Refreshing written indicators with newly loaded rows.

Where every row counts, an indicator is a set of (person, year) pairs, so a
refresh only ever adds rows: the new rows' pairs, minus those already written,
are appended to the written table.  The result equals rebuilding the indicator over all
rows, while reading only the new rows and the (much smaller) indicator.

Where only current versions count, a correction may also take a year away, so
the table of all outcomes keeps which record supports which person-year.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personyear.functions.fiscal import ntz
from personyear.operators.indicators import PERSON, YEAR, narrow_flags, widen_flags
from personyear.operators.spells import ANCHOR
from personyear.operators.versions import current_versions, union_all
from personyear.plans.linkage import SHORT
from personyear.plans.outcomes import (DAY_FIRST, DOMESTIC_VIOLENCE, OUTCOMES, Outcome, load_source,
                                       pairs_of, prepare)
from personyear.session import scoped_dir
from personyear.sources.tables import read_table

DEFAULT_CUTOFF = datetime(2019, 7, 1)


def write_indicator_table(wide: DataFrame, path: str) -> None:
    wide.write.mode("overwrite").parquet(path)


def merge_new_rows(spark: SparkSession, path: str, new_rows: DataFrame, outcome: Outcome,
                   rule: str = ANCHOR) -> DataFrame:
    """Append to the indicator at ``path`` the person-years of ``new_rows``
    it does not hold yet (null person keys compare equal)."""
    o = outcome
    existing = narrow_flags(spark.read.parquet(path), o.code, o.lo, o.hi)
    fresh = pairs_of(prepare(new_rows, o), rule, o.lo, o.hi)
    same = (fresh[PERSON].eqNullSafe(existing[PERSON])) & (fresh[YEAR] == existing[YEAR])
    added = fresh.join(existing, same, "left_anti")
    widen_flags(added, o.code, o.lo, o.hi).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def domestic_violence_indicator_incremental(spark: SparkSession, tables_dir: str,
                                            cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Write the domestic violence indicator from rows loaded before
    ``cutoff``, then merge in the rows loaded at or after it."""
    o = DOMESTIC_VIOLENCE
    path = f"{scoped_dir(spark, 'dv_indicator_incremental', tables_dir)}/indicator"
    rows = read_table(spark, tables_dir, o.extract.name)
    before = F.col("ingested_at") < ntz(cutoff)
    first = widen_flags(pairs_of(prepare(rows.filter(before), o), ANCHOR, o.lo, o.hi),
                        o.code, o.lo, o.hi)
    write_indicator_table(first, path)
    return merge_new_rows(spark, path, rows.filter(~before), o)


def record_support(rows: dict[str, DataFrame]) -> DataFrame:
    """What current versions say: (outcome, id, loaded, ppn, fy_start), a row
    per year a record flags and one without person and year for the record itself."""
    parts = []
    for code, df in rows.items():
        o = OUTCOMES[code]
        ex = o.extract
        who = F.struct(F.col(ex.id_col).alias("id"), F.col(ex.ingested_col).alias("loaded"), F.col(ex.person_col).alias(PERSON))
        current = current_versions(df, ex.id_col, ex.ingested_col).withColumn(ex.person_col, who)
        years = pairs_of(prepare(current, o, DAY_FIRST), ANCHOR, o.lo, o.hi, distinct=False)
        itself = df.groupBy(F.col(ex.id_col).alias("id")).agg(F.max(ex.ingested_col).alias("loaded"))
        parts.append(years.select(f"{PERSON}.*", YEAR).unionByName(itself, allowMissingColumns=True)
                     .select(F.lit(code).alias("outcome"), "*"))
    return union_all(parts)


def latest_support(old: DataFrame, arrived: DataFrame) -> DataFrame:
    """The rows of every record's latest version.  A version that both sides hold
    is the same rows, so the old ones stay."""
    version, record = F.struct("loaded", "held"), Window.partitionBy("outcome", "id")
    both = old.withColumn("held", F.lit(True)).unionByName(arrived.withColumn("held", F.lit(False)))
    return (both.where("loaded is not null").withColumn("_latest", F.max(version).over(record))
            .where(version == F.col("_latest")).drop("held", "_latest"))


def _flags(support: DataFrame) -> DataFrame:
    return support.where(f"{PERSON} is not null and {YEAR} is not null").groupBy(PERSON, YEAR).agg(
        *[F.max((F.col("outcome") == code).cast("int")).alias(short) for code, short in SHORT.items()])


def write_outcomes(spark: SparkSession, path: str, rows: dict[str, DataFrame]) -> DataFrame:
    """Write the table of all outcomes from extract rows, keyed by outcome
    code, with the support that later refreshes need."""
    record_support(rows).write.mode("overwrite").parquet(f"{path}/support")
    _flags(spark.read.parquet(f"{path}/support")).write.mode("overwrite").parquet(f"{path}/outcomes")
    return spark.read.parquet(f"{path}/outcomes")


def refresh_outcomes(spark: SparkSession, path: str, new_rows: dict[str, DataFrame], new_path: str) -> DataFrame:
    """Work newly loaded rows into the table at ``path``; the result is written
    to ``new_path``, so a failed run leaves the old table whole.

    Only person-years that a newly loaded record had or has are judged anew; one
    that no current version supports goes.  Rows worked in before are no newer
    than what the table holds, so they change nothing."""
    old, table = spark.read.parquet(f"{path}/support"), spark.read.parquet(f"{path}/outcomes")
    record_support(new_rows).write.mode("overwrite").parquet(f"{new_path}/arrived")
    arrived = spark.read.parquet(f"{new_path}/arrived")
    latest_support(old, arrived).write.mode("overwrite").parquet(f"{new_path}/support")
    support = spark.read.parquet(f"{new_path}/support")
    had = old.join(arrived.select("outcome", "id").distinct(), ["outcome", "id"], "left_semi")
    touched = had.unionByName(arrived).select(PERSON, YEAR).dropna().distinct()
    (table.join(touched, [PERSON, YEAR], "left_anti")
     .unionByName(_flags(support.join(touched, [PERSON, YEAR], "left_semi")))
     .write.mode("overwrite").parquet(f"{new_path}/outcomes"))
    return spark.read.parquet(f"{new_path}/outcomes")


def all_outcomes_current_refresh(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Write the four outcomes of current record versions from the rows loaded
    before ``cutoff``, then work the later rows in; corrected records may add,
    move or remove a person's years."""
    path = scoped_dir(spark, "outcomes_refresh", tables_dir)
    rows = {code: load_source(spark, tables_dir, o) for code, o in OUTCOMES.items()}
    before = F.col("ingested_at") < ntz(cutoff)
    write_outcomes(spark, f"{path}/first", {code: df.where(before) for code, df in rows.items()})
    return refresh_outcomes(spark, f"{path}/first", {code: df.where(~before) for code, df in rows.items()}, f"{path}/refreshed")
