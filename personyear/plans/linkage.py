"""Analyses across the four outcome indicators.

Every analysis starts from the indicators' (ppn, fy_start) pairs, exactly
as the indicator jobs define them (anchor rule, own windows, every row
counting).  Pairs of the four outcomes are unioned with an outcome tag and
combined with grouped aggregates rather than joins wherever possible, so
each analysis is one or two shuffles and a heavy person key is folded
map-side.  Null person keys are dropped unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personyear.operators.spells import ANCHOR, OVERLAP
from personyear.operators.timeline import next_point_after
from personyear.operators.versions import union_all
from personyear.plans.custody import custody_stays
from personyear.plans.outcomes import (DOMESTIC_VIOLENCE, HOMELESSNESS, JUVENILE_JUSTICE,
                                       OUTCOMES, SCHOOL_SUSPENSION, Outcome, pairs_of,
                                       prepared_outcome)
from personyear.plans.victims import current_dv_reports
from personyear.session import scoped_dir
from personyear.sources.tables import EXTRACTS, read_table

# Short lower-case names used as column names and labels.
SHORT = {"DV": "dv", "HS": "hs", "JJ_Adm": "jj", "Sus": "sus"}
PANEL_YEARS = (2010, 2018)
COOCCURRENCE_YEARS = (2014, 2018)
COHORT_YEARS = (2010, 2016)


def tagged_pairs(spark: SparkSession, tables_dir: str, outcomes=None,
                 drop_null_person: bool = True, distinct: bool = False) -> DataFrame:
    """(outcome, ppn, fy_start) of the given outcomes (all four by
    default).  Per-outcome pairs are left un-deduplicated unless asked:
    the caller's aggregate removes repeats in the same shuffle."""
    frames = []
    for o in outcomes or OUTCOMES.values():
        prep = prepared_outcome(spark, tables_dir, o)
        p = pairs_of(prep, ANCHOR, o.lo, o.hi, distinct=distinct)
        if drop_null_person:
            p = p.filter(F.col("ppn").isNotNull())
        frames.append(p.select(F.lit(o.code).alias("outcome"), "ppn", "fy_start"))
    return union_all(frames)


def _year_grid(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """(outcome, fy_start) for every year of each outcome's window: a
    fixed frame of at most a few dozen rows."""
    rows = [(o.code, y) for o in outcomes for y in range(o.lo, o.hi + 1)]
    return spark.createDataFrame(rows, "outcome string, fy_start int")


def person_year_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (ppn, fy_start) flagged by any outcome, with 0/1 columns
    dv, hs, jj, sus."""
    pairs = tagged_pairs(spark, tables_dir)
    return pairs.groupBy("ppn", "fy_start").agg(
        *[F.max((F.col("outcome") == code).cast("int")).alias(short)
          for code, short in SHORT.items()])


def all_outcomes_person_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-year table with the four outcome flags side by side."""
    return person_year_flags(spark, tables_dir).select(
        "ppn", F.col("fy_start").cast("int"), "dv", "hs", "jj", "sus")


def person_fy_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced panel: every flagged person times every year 2010-2018,
    zeros included; hs is null before its window opens (2014).

    One grouped aggregate builds a per-person bit set of flagged years for
    each outcome; the nine panel rows per person are then generated from
    it without a join."""
    lo, hi = PANEL_YEARS
    pairs = tagged_pairs(spark, tables_dir)
    bits = {short: F.bit_or(F.when(F.col("outcome") == code,
                                   F.call_function("shiftleft", F.lit(1), F.col("fy_start") - lo)))
            for code, short in SHORT.items()}
    per_person = (pairs.filter(F.col("fy_start").between(lo, hi)).groupBy("ppn")
                       .agg(*[F.coalesce(b, F.lit(0)).alias(f"_{s}") for s, b in bits.items()]))
    years = F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("fy_start")
    panel = per_person.select("ppn", "_dv", "_hs", "_jj", "_sus", years)

    def flag(short: str) -> F.Column:
        return F.call_function("shiftright", F.col(f"_{short}"),
                               F.col("fy_start") - lo).bitwiseAND(F.lit(1))

    hs = F.when(F.col("fy_start") >= HOMELESSNESS.lo, flag("hs"))
    return panel.select("ppn", F.col("fy_start").cast("int"),
                        flag("dv").cast("int").alias("dv"), hs.cast("int").alias("hs"),
                        flag("jj").cast("int").alias("jj"), flag("sus").cast("int").alias("sus"))


def persons_flagged_per_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct people flagged per outcome and year of its window, zeros
    included."""
    counts = (tagged_pairs(spark, tables_dir).groupBy("outcome", "fy_start")
              .agg(F.count_distinct("ppn").alias("n_persons")))
    grid = _year_grid(spark, list(OUTCOMES.values()))
    return (grid.join(counts, ["outcome", "fy_start"], "left")
                .select("outcome", "fy_start",
                        F.coalesce("n_persons", F.lit(0)).cast("long").alias("n_persons")))


def approx_persons_flagged_per_fy(spark: SparkSession, tables_dir: str,
                                  lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct people flagged per outcome and year.

    Each map task builds one compact sketch per (outcome, year) and only
    sketches are shuffled, never person keys.  ``lg_config_k=16`` gives a
    relative standard error of about 0.4%, keeping estimates well inside
    2%; small counts are held exactly by the sketch's list mode."""
    sketch = F.hll_sketch_agg("ppn", lg_config_k)
    est = (tagged_pairs(spark, tables_dir).groupBy("outcome", "fy_start")
           .agg(F.hll_sketch_estimate(sketch).alias("n_persons_est")))
    grid = _year_grid(spark, list(OUTCOMES.values()))
    return (grid.join(est, ["outcome", "fy_start"], "left")
                .select("outcome", "fy_start",
                        F.coalesce("n_persons_est", F.lit(0)).cast("double").alias("n_persons_est")))


def outcome_combination_estimates(spark: SparkSession, tables_dir: str, lg_entries: int = 16) -> DataFrame:
    """People in either, in both, and in only the first of two outcomes' years, for
    every pair of years of every two outcomes, estimated from stored summaries.

    A theta sketch per outcome and year keeps the smallest hashes of its persons,
    half a megabyte at most.  They are written once (``outcome_sketches``), and any
    combination is answered from them alone, to about 0.4% of the persons in either."""
    persons = tagged_pairs(spark, tables_dir).unionByName(  # years without persons have an empty sketch
        _year_grid(spark, list(OUTCOMES.values())).withColumn("ppn", F.lit(None).cast("string")))
    path = f"{scoped_dir(spark, 'outcome_sketches', tables_dir)}/sketches"
    persons.groupBy("outcome", "fy_start").agg(F.theta_sketch_agg("ppn", lg_entries).alias("sketch")).write.mode("overwrite").parquet(path)
    order = F.create_map(*[F.lit(v) for n, o in enumerate(SHORT) for v in (o, n)])
    name = F.create_map(*[F.lit(v) for pair in SHORT.items() for v in pair])
    side = lambda s: spark.read.parquet(path).select(F.element_at(order, F.col("outcome")).alias(f"n_{s}"), F.element_at(name, F.col("outcome")).alias(f"outcome_{s}"),
                                                     F.col("fy_start").cast("int").alias(f"fy_{s}"), F.col("sketch").alias(s))
    # A few dozen summaries, so joining every two of them is small.
    pairs = side("a").join(F.broadcast(side("b")), F.col("n_a") < F.col("n_b"))
    estimate = lambda f: F.theta_sketch_estimate(f).cast("double")
    return pairs.select("outcome_a", "fy_a", "outcome_b", "fy_b", estimate(F.theta_union("a", "b", lg_entries)).alias("n_either_est"),
                        estimate(F.theta_intersection("a", "b")).alias("n_both_est"), estimate(F.theta_difference("a", "b")).alias("n_only_a_est"))


def outcome_cooccurrence_by_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with both outcomes of each pair in the same year, for every
    pair and year 2014-2018 (all 30 rows, zeros included)."""
    lo, hi = COOCCURRENCE_YEARS
    flags = person_year_flags(spark, tables_dir).filter(F.col("fy_start").between(lo, hi))
    names = list(SHORT.values())
    combos = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    sums = flags.groupBy("fy_start").agg(
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for a, b in combos])
    years = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("fy_start"))
    full = years.join(sums, "fy_start", "left")
    stacked = full.select("fy_start", F.explode(F.array(*[
        F.struct(F.lit(a).alias("outcome_a"), F.lit(b).alias("outcome_b"),
                 F.coalesce(F.col(f"{a}__{b}"), F.lit(0)).cast("long").alias("n_persons"))
        for a, b in combos])).alias("_c"))
    return stacked.select("fy_start", "_c.outcome_a", "_c.outcome_b", "_c.n_persons")


def first_flagged_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's first flagged year and number of flagged years per
    outcome."""
    pairs = tagged_pairs(spark, tables_dir)
    return (pairs.groupBy("ppn", "outcome")
                 .agg(F.min("fy_start").cast("int").alias("first_fy"),
                      F.count_distinct("fy_start").cast("int").alias("n_years"))
                 .select("ppn", "outcome", "first_fy", "n_years"))


def longest_consecutive_dv_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive domestic violence years per person (the
    earliest on ties) and the number of runs.  Each person has at most
    nine flagged years, so the per-person window is bounded."""
    pairs = tagged_pairs(spark, tables_dir, [DOMESTIC_VIOLENCE], distinct=True)
    run_id = F.col("fy_start") - F.row_number().over(Window.partitionBy("ppn").orderBy("fy_start"))
    runs = (pairs.withColumn("_run", run_id).groupBy("ppn", "_run")
                 .agg(F.min("fy_start").alias("run_start"), F.count(F.lit(1)).alias("run_length")))
    best = F.max(F.struct(F.col("run_length"), (-F.col("run_start")).alias("neg_start")))
    return (runs.groupBy("ppn")
                .agg(best.alias("_best"), F.count(F.lit(1)).alias("n_runs"))
                .select("ppn", (-F.col("_best.neg_start")).cast("int").alias("run_start"),
                        F.col("_best.run_length").cast("int").alias("run_length"),
                        F.col("n_runs").cast("int")))


def dv_then_custody_next_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People flagged for domestic violence in a year and for custody in
    the next."""
    dv = tagged_pairs(spark, tables_dir, [DOMESTIC_VIOLENCE], distinct=True)
    jj = tagged_pairs(spark, tables_dir, [JUVENILE_JUSTICE], distinct=True)
    return (dv.select("ppn", "fy_start")
              .join(jj.select("ppn", (F.col("fy_start") - 1).alias("fy_start")),
                    ["ppn", "fy_start"], "left_semi"))


def suspension_cohort_custody_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For students first suspended in each year 2010-2016, how many were
    flagged for custody in that year or the two after."""
    lo, hi = COHORT_YEARS
    sus = tagged_pairs(spark, tables_dir, [SCHOOL_SUSPENSION])
    jj = tagged_pairs(spark, tables_dir, [JUVENILE_JUSTICE], distinct=True)
    cohorts = sus.groupBy("ppn").agg(F.min("fy_start").alias("cohort_fy"))
    followed = (cohorts.join(jj.select("ppn", F.col("fy_start").alias("_jy")), "ppn")
                       .filter(F.col("_jy").between(F.col("cohort_fy"), F.col("cohort_fy") + 2))
                       .select("ppn").distinct())
    flagged = cohorts.join(followed.withColumn("_hit", F.lit(1)), "ppn", "left")
    per = (flagged.groupBy("cohort_fy")
                  .agg(F.count(F.lit(1)).alias("n_students"),
                       F.count("_hit").alias("n_with_custody")))
    years = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("cohort_fy"))
    out = years.join(per, "cohort_fy", "left")
    n = F.coalesce("n_students", F.lit(0)).cast("long")
    k = F.coalesce("n_with_custody", F.lit(0)).cast("long")
    return out.select("cohort_fy", n.alias("n_students"), k.alias("n_with_custody"),
                      F.when(n > 0, k / n).cast("double").alias("share"))


def anchor_vs_overlap_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(outcome, person, year) pairs found by only one of the two spell
    rules, per spell outcome in its own window; a null person is a
    person.  A tagged union and one grouped aggregate, so null keys group
    together without a null-safe join."""
    frames = []
    for o in (HOMELESSNESS, JUVENILE_JUSTICE, SCHOOL_SUSPENSION):
        prep = prepared_outcome(spark, tables_dir, o)
        for rule in (ANCHOR, OVERLAP):
            frames.append(pairs_of(prep, rule, o.lo, o.hi, distinct=False)
                          .select(F.lit(o.code).alias("outcome"), "ppn", "fy_start",
                                  F.lit(rule).alias("rule")))
    found = union_all(frames).groupBy("outcome", "ppn", "fy_start").agg(
        F.max((F.col("rule") == ANCHOR).cast("int")).alias("_a"),
        F.max((F.col("rule") == OVERLAP).cast("int")).alias("_o"))
    return (found.filter(F.col("_a") + F.col("_o") == 1)
                 .select("outcome", "ppn", F.col("fy_start").cast("int"),
                         F.when(F.col("_a") == 1, F.lit(ANCHOR)).otherwise(F.lit(OVERLAP))
                         .alias("only_in")))


def source_presence_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per combination of extracts they appear in (any row, no
    filter): a linkage coverage table."""
    frames = []
    for short, o in zip(SHORT.values(), OUTCOMES.values()):
        ex = EXTRACTS[o.extract.name]
        frames.append(read_table(spark, tables_dir, ex.name, [ex.person_col])
                      .filter(F.col(ex.person_col).isNotNull())
                      .select(F.col(ex.person_col).alias("ppn"), F.lit(short).alias("src")))
    per_person = union_all(frames).groupBy("ppn").agg(
        *[F.max((F.col("src") == s).cast("int")).alias(f"in_{s}") for s in SHORT.values()])
    flags = [f"in_{s}" for s in SHORT.values()]
    return per_person.groupBy(*flags).agg(F.count(F.lit(1)).alias("n_persons"))


def days_from_dv_to_custody(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from each person's first qualifying domestic violence
    report (current versions) to their next custody admission after it."""
    from personyear.operators.cleaning import MICROS_PER_DAY
    reports = current_dv_reports(spark, tables_dir).filter(F.col("ppn").isNotNull())
    first = reports.groupBy("ppn").agg(F.min("Event_Reported_date").alias("first_report_at"))
    stays = custody_stays(spark, tables_dir, require_person=True)
    points = stays.select("ppn", F.col("AdmissionDate").alias("_adm"))
    nxt = next_point_after(first, points, "ppn", "first_report_at", "_adm",
                           out_col="next_admission_at").filter(
        F.col("next_admission_at").isNotNull())
    gap = F.timestamp_diff("MICROSECOND", F.col("first_report_at"), F.col("next_admission_at"))
    return nxt.select("ppn", "first_report_at", "next_admission_at",
                      F.floor(gap / F.lit(MICROS_PER_DAY)).cast("long").alias("days"))


def outcome_transitions_by_fy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People flagged for one outcome in a year and for another (or the
    same) outcome in the next year, for every ordered pair of outcomes and
    every pair of consecutive years 2010-11 to 2017-18 (all rows, zeros
    included): the year-to-year flows an evaluation model starts from.
    Null where homelessness was not measured yet in its year (before 2014).

    The person-year flags are joined to themselves one year on: each side
    has one row per (person, year), so no person's rows multiply."""
    names = list(SHORT.values())
    flags = person_year_flags(spark, tables_dir)
    nxt = flags.select("ppn", (F.col("fy_start") - 1).alias("fy_start"),
                       *[F.col(n).alias(f"next_{n}") for n in names])
    both = flags.join(nxt, ["ppn", "fy_start"])
    sums = both.groupBy("fy_start").agg(
        *[F.sum(F.col(a) * F.col(f"next_{b}")).alias(f"{a}__{b}") for a in names for b in names])
    lo, hi = PANEL_YEARS
    years = spark.range(lo, hi).select(F.col("id").cast("int").alias("fy_start"))

    def count(a: str, b: str):
        first = max([lo] + [HOMELESSNESS.lo - later for later, n in enumerate((a, b)) if n == "hs"])
        return F.when(F.col("fy_start") >= first, F.coalesce(F.col(f"{a}__{b}"), F.lit(0))).cast("long")

    stacked = years.join(sums, "fy_start", "left").select("fy_start", F.explode(F.array(*[
        F.struct(F.lit(a).alias("outcome_from"), F.lit(b).alias("outcome_to"),
                 count(a, b).alias("n_persons"))
        for a in names for b in names])).alias("_t"))
    return stacked.select("fy_start", "_t.outcome_from", "_t.outcome_to", "_t.n_persons")
