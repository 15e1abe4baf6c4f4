"""Reports for evaluators: is a year complete, and did support change outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.functions.fiscal import fy_range_filter, fy_start
from personyear.operators.cleaning import filter_category
from personyear.operators.indicators import PERSON, YEAR
from personyear.operators.versions import union_all
from personyear.plans.linkage import SHORT, tagged_pairs
from personyear.plans.outcomes import (DAY_FIRST, OUTCOMES, load_source, pairs_of, parse_text_spell_dates, prepare,
                                       prepare_parsed)
from personyear.plans.quality import LATE_AFTER_DAYS
from personyear.session import scoped_dir

LAST_CUTOFF = 2021
SUPPORT_YEARS = (2014, 2017)
HISTORY_YEARS = 3
LAST_YEAR = 2018


def indicator_completeness_by_load_date(spark: SparkSession, tables_dir: str, last: int = LAST_CUTOFF) -> DataFrame:
    """Persons each outcome flags for a year from the rows loaded before each
    later 1 July up to ``last``, and their share of those flagged in the end.

    A person-year counts from its first supporting row on, so one aggregate
    gives every cut-off."""
    first = []
    for o in OUTCOMES.values():
        ex = o.extract
        who = F.struct(F.col(ex.person_col).alias("key"), F.col(ex.ingested_col).alias("loaded"))
        rows = load_source(spark, tables_dir, o).where(F.col(ex.person_col).isNotNull()).withColumn(ex.person_col, who)
        pairs = pairs_of(prepare(rows, o, DAY_FIRST), lo=o.lo, hi=o.hi, distinct=False)
        first.append(pairs.groupBy(f"{PERSON}.key", YEAR).agg(F.min(f"{PERSON}.loaded").alias("loaded"))
                     .groupBy(F.lit(o.code).alias("outcome"), YEAR, fy_start("loaded").alias("loaded_fy"))
                     .agg(F.count(F.lit(1)).alias("n")))
    grid = spark.createDataFrame([(o.code, y, c) for o in OUTCOMES.values() for y in range(o.lo, o.hi + 1)
                                  for c in range(y + 1, last + 1)], "outcome string, fy_start int, cutoff int")
    n = F.coalesce(F.sum(F.when(F.col("loaded_fy") < F.col("cutoff"), F.col("n"))), F.lit(0))
    return (grid.join(union_all(first), ["outcome", YEAR], "left").groupBy("outcome", YEAR, "cutoff")
            .agg(n.alias("n_persons"), (n / F.sum("n")).alias("share_of_final"))
            .select("outcome", YEAR, F.make_date("cutoff", F.lit(7), F.lit(1)).alias("loaded_before"), "n_persons",
                    "share_of_final"))


def indicator_window_summary(spark: SparkSession, tables_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per outcome and year of its window: persons flagged, rows set aside
    for a missing or an invalid date, and the share of rows loaded late.  Rows
    without a usable start have a line of their own, with no year.  Written
    beside the indicator files."""
    parts, grid = [], []
    for o in OUTCOMES.values():
        ex = o.extract
        rows = load_source(spark, tables_dir, o)
        start, end = F.col(ex.start_col), F.col(ex.end_col or ex.start_col)
        missing = start.isNull() if o.fill_end else start.isNull() | end.isNull()
        invalid = F.lit(False)
        if ex.text_dates:
            rows = parse_text_spell_dates(rows, ex.start_col, ex.end_col)
            status = [F.col(f"{c}_status") for c in (ex.start_col, ex.end_col)]
            missing = (status[0] == "missing") | (status[1] == "missing")
            invalid = ~missing & ((status[0] == "invalid") | (status[1] == "invalid"))
            ready = prepare_parsed(rows, o)
        else:
            ready = prepare(rows, o)
        if o.category:
            rows = filter_category(rows, "Incident_Category", o.category)
        late = F.col(ex.ingested_col) > start + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
        code = F.lit(o.code).alias("outcome")
        parts.append(rows.where(start.isNull() | fy_range_filter(start, o.lo, o.hi, ex.text_dates))
                     .groupBy(code, fy_start(start).alias(YEAR))
                     .agg(F.lit(0).cast("long").alias("n_persons"), F.count_if(missing).alias("n_missing"),
                          F.count_if(invalid).alias("n_invalid"), F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late")))
        parts.append(pairs_of(ready, lo=o.lo, hi=o.hi).where(F.col(PERSON).isNotNull()).groupBy(code, YEAR)
                     .agg(F.count(F.lit(1)).alias("n_persons"), *[F.lit(0).cast("long").alias(c)
                                                                  for c in ("n_missing", "n_invalid", "n", "late")]))
        grid += [(o.code, y, *[0] * 5) for y in (None, *range(o.lo, o.hi + 1))]
    sums = ("n_persons", "n_missing", "n_invalid", "n", "late")
    parts.append(spark.createDataFrame(grid, f"outcome string, {YEAR} int, " + ", ".join(f"{c} long" for c in sums)))
    share = F.when(F.col(YEAR).isNotNull(), F.try_divide("late", "n"))
    path = f"{scoped_dir(spark, 'indicators', tables_dir)}/indicator_window_summary"
    (union_all(parts).groupBy("outcome", YEAR).agg(*[F.sum(c).alias(c) for c in sums])
     .select("outcome", YEAR, *sums[:3], share.alias("late_share")).coalesce(1).write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def support_matched_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of people first supported for homelessness in a year beside
    those of people never supported who had the same outcomes in the three
    years before, year by year.

    Persons are counted per history first; there are at most 512 histories a
    year, so the matching itself is small whatever the number of persons."""
    lo, hi = SUPPORT_YEARS
    first, outcomes = lo - HISTORY_YEARS, ("dv", "jj", "sus")
    codes = {short: code for code, short in SHORT.items()}

    def years(short):  # a bit per year from `first` on
        bit = F.call_function("shiftleft", F.lit(1), F.col(YEAR) - first)
        return F.coalesce(F.bit_or(F.when((F.col("outcome") == codes[short]) & (F.col(YEAR) >= first), bit)), F.lit(0))

    people = tagged_pairs(spark, tables_dir).groupBy(PERSON).agg(
        F.min(F.when(F.col("outcome") == codes["hs"], F.col(YEAR))).alias("supported"), *[years(s).alias(s) for s in outcomes])
    year = F.col("support_fy") - lo
    history = [F.call_function("shiftright", F.col(s), year).bitwiseAND(F.lit((1 << HISTORY_YEARS) - 1)).alias(f"{s}_before")
               for s in outcomes]
    is_first = F.col("supported").isNotNull()
    flags = [(s, y) for s in outcomes for y in range(first, LAST_YEAR + 1)]
    counts = (people.withColumn("support_fy", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
              .where("supported is null or supported = support_fy").select("*", *history)
              .where("dv_before + jj_before + sus_before > 0")
              .groupBy("support_fy", *[f"{s}_before" for s in outcomes])
              .agg(F.count_if(is_first).alias("a"), F.count_if(~is_first).alias("b"),
                   *[F.count_if(group & (F.col(s).bitwiseAND(F.lit(1 << (y - first))) != 0)).alias(f"{name}_{s}_{y}")
                     for s, y in flags for name, group in (("a", is_first), ("b", ~is_first))]))
    cells = counts.select("support_fy", "a", "b", F.inline(F.array(*[
        F.struct(F.lit(s).alias("outcome"), F.lit(y).alias(YEAR), F.col(f"a_{s}_{y}").alias("fa"), F.col(f"b_{s}_{y}").alias("fb"))
        for s, y in flags])))
    matched = (F.col("a") > 0) & (F.col("b") > 0)
    n_matched = F.coalesce(F.sum(F.when(matched, F.col("a"))), F.lit(0))
    grid = spark.createDataFrame([(f, s, y) for f in range(lo, hi + 1) for s, y in flags if y >= f - HISTORY_YEARS],
                                 f"support_fy int, outcome string, {YEAR} int")
    return grid.join(cells, ["support_fy", "outcome", YEAR], "left").groupBy("support_fy", "outcome", YEAR).agg(
        F.coalesce(F.sum("a"), F.lit(0)).alias("n_supported"), n_matched.alias("n_matched"),
        F.try_divide(F.sum(F.when(matched, F.col("fa"))), n_matched).alias("supported_share"),
        F.try_divide(F.sum(F.when(matched, F.col("fb") * F.col("a") / F.col("b"))), n_matched).alias("comparison_share"))
