"""Following persons up: how long until custody, and would it have come anyway."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personyear.functions.fiscal import fy_start, ntz
from personyear.operators.cleaning import MICROS_PER_DAY
from personyear.operators.indicators import PERSON, YEAR
from personyear.operators.running import rank_in_groups
from personyear.operators.survival import product_limit
from personyear.operators.timeline import next_point_after
from personyear.operators.versions import union_all
from personyear.plans.custody import custody_days_per_person_fy, custody_stays
from personyear.plans.evaluation import HISTORY_YEARS, LAST_YEAR, SUPPORT_YEARS
from personyear.plans.linkage import SHORT, tagged_pairs
from personyear.plans.outcomes import HOMELESSNESS
from personyear.plans.services import suspension_days_per_student_fy
from personyear.plans.victims import current_dv_reports, dv_reports_per_person_fy
from personyear.session import scoped_dir

FOLLOWED_UNTIL = datetime(2021, 1, 1)
EARLIEST_REPORT = datetime(1990, 1, 1)
COHORTS = (2010, 2018)
CALIPER = 0.2


def dv_to_custody_survival(spark: SparkSession, tables_dir: str, until: datetime = FOLLOWED_UNTIL) -> DataFrame:
    """Share of people not yet in custody, by days since their first domestic
    violence report and year of that report.

    Not everybody is followed for equally long, so it is a product-limit
    estimate; people without custody leave it at ``until``.  Reports dated before
    1990 are typing slips and don't count."""
    reports = current_dv_reports(spark, tables_dir).where(F.col("ppn").isNotNull() & (F.col("Event_Reported_date") >= ntz(EARLIEST_REPORT)))
    first = reports.groupBy("ppn").agg(F.min("Event_Reported_date").alias("reported_at")).where(
        fy_start("reported_at").between(*COHORTS))
    admissions = custody_stays(spark, tables_dir).where(F.col("AdmissionDate") < ntz(until)).select("ppn", "AdmissionDate")
    followed = next_point_after(first, admissions, "ppn", "reported_at", "AdmissionDate", out_col="admitted_at")
    micros = F.timestamp_diff("MICROSECOND", F.col("reported_at"), F.coalesce("admitted_at", ntz(until)))
    times = followed.select(fy_start("reported_at").cast("int").alias("cohort_fy"), F.expr("admitted_at is not null").alias("admitted"),
                            F.floor(micros / F.lit(MICROS_PER_DAY)).alias("day"))
    curve = product_limit(times, "cohort_fy", "day", "admitted")
    return curve.withColumn("day", F.col("day").cast("int"))


# --- comparison by the estimated chance of support ---------------------------------

def fit_logistic(rows: DataFrame, group: str, label: str, traits: list[str], penalty: float = 1.0, tolerance: float = 1e-10,
                 most_rounds: int = 50) -> dict[int, list[float]]:
    """Per ``group``, the intercept and the coefficients that maximise the
    log-likelihood of ``label`` (0 or 1) less half of ``penalty`` times their sum of squares.

    Newton's method.  Each round is one aggregate over all rows, whose sums (a
    gradient and a matrix per group) are what reaches the Spark driver.  A step
    that doesn't improve the fit is halved.
    """
    x = [F.lit(1.0), *[F.col(t) for t in traits]]
    size = len(x)
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    fitted = {r[0]: np.zeros(size) for r in rows.select(group).distinct().collect()}
    values, steps = dict.fromkeys(fitted, -math.inf), dict.fromkeys(fitted, np.zeros(size))
    tried = dict(fitted)
    for _ in range(most_rounds):
        if not tried:
            break
        table = F.create_map(*[c for g, b in tried.items() for c in (F.lit(g), F.array(*map(F.lit, b.tolist())))])
        odds = sum((F.get(F.element_at(table, F.col(group)), F.lit(n)) * c for n, c in enumerate(x)), F.lit(0.0))
        scored = (rows.where(F.col(group).isin(list(tried))).withColumn("_odds", odds)
                  .withColumn("_p", 1 / (1 + F.exp(-F.col("_odds")))))
        likelihood = F.col(label) * F.col("_odds") - F.greatest("_odds", F.lit(0.0)) - F.log1p(F.exp(-F.abs("_odds")))
        sums = scored.groupBy(group).agg(
            F.sum(likelihood), *[F.sum((F.col(label) - F.col("_p")) * c) for c in x],
            *[F.sum(F.col("_p") * (1 - F.col("_p")) * x[i] * x[j]) for i, j in cells]).collect()
        following = {}
        for g, value, *rest in sums:
            now = tried[g]
            value -= penalty * float(now @ now) / 2
            if value < values[g] - 1e-9 * abs(values[g]):
                steps[g] = steps[g] / 2
                following[g] = fitted[g] + steps[g]
                continue
            matrix = penalty * np.eye(size)
            for (i, j), v in zip(cells, rest[size:]):
                matrix[i, j] += v
                matrix[j, i] += v * (i != j)
            fitted[g], values[g] = now, value
            steps[g] = np.linalg.solve(matrix, np.array(rest[:size]) - penalty * now)
            if np.abs(steps[g]).max() > tolerance:
                following[g] = now + steps[g]
        tried = following
    return {g: c.tolist() for g, c in fitted.items()}


def match_nearby(rows: DataFrame, group: str, side: str, place: str, reach: str, key: str, path: str) -> DataFrame:
    """(``group``, ``key``, ``partner``): one row per row of ``side`` 1, with one
    of ``side`` 0 whose ``place`` differs by ``reach`` at most.

    Nobody is used twice, and who stays alone has no unused partner within reach.
    The line is cut into cells as wide as the reach.  Those in one cell are paired
    off first, in any order.  Then each cell holds one side only, and what is left
    in two neighbouring cells is paired outwards from their border: if a pair is
    too far apart, so are all after it.  Every step numbers rows within a cell and joins
    equal numbers, so a crowded cell is spread over many tasks.
    """
    spark = rows.sparkSession
    left = rows.select(group, side, key, F.col(place).alias("_at"), F.col(reach).alias("_reach"),
                       F.when(F.col(reach) > 0, F.floor(F.col(place) / F.col(reach))).otherwise(F.lit(0)).alias("_cell"))
    found = []
    for turn, cell in enumerate((F.col("_cell"), F.floor(F.col("_cell") / 2), F.floor((F.col("_cell") + 1) / 2))):
        border = (2 * cell + (1 if turn == 1 else 0)) * F.col("_reach")  # between the two cells
        outwards = F.abs(F.col("_at") - border) if turn else F.lit(0.0)
        numbered = rank_in_groups(left.withColumn("_pair", cell).withColumn("_far", outwards), [group, "_pair", side], ["_far"], "_n",
                                  f"{path}/numbered_{turn}")
        a = numbered.where(F.col(side) == 1)
        b = numbered.where(F.col(side) == 0).select(group, "_pair", "_n", F.col(key).alias("partner"), F.col("_at").alias("_there"))
        pairs = a.join(b, [group, "_pair", "_n"]).where(F.abs(F.col("_at") - F.col("_there")) <= F.col("_reach"))
        pairs.select(group, key, "partner").write.mode("overwrite").parquet(f"{path}/pairs_{turn}")
        pairs = spark.read.parquet(f"{path}/pairs_{turn}")
        found.append(pairs)
        used = pairs.select(group, F.explode(F.array(key, "partner")).alias(key))
        left.join(used, [group, key], "left_anti").write.mode("overwrite").parquet(f"{path}/left_{turn}")
        left = spark.read.parquet(f"{path}/left_{turn}")
    return union_all([*found, left.where(F.col(side) == 1).select(group, key, F.lit(None).cast("string").alias("partner"))])


def _traits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Per support year and person, what happened in each of the years before."""
    lo, hi = SUPPORT_YEARS
    sources = [dv_reports_per_person_fy(spark, tables_dir), custody_days_per_person_fy(spark, tables_dir),
               suspension_days_per_student_fy(spark, tables_dir)]
    counts = union_all([df.select(F.col(df.columns[0]).alias(PERSON), YEAR, F.lit(n).alias("source"), F.col(df.columns[2]).cast("double").alias("x"))
                        for n, df in enumerate(sources)]).where(F.col(PERSON).isNotNull())
    years = F.explode(F.sequence(F.greatest(F.lit(lo), F.col(YEAR) + 1), F.least(F.lit(hi), F.col(YEAR) + HISTORY_YEARS)))
    in_reach = counts.where(F.col(YEAR).between(lo - HISTORY_YEARS, hi - 1)).withColumn("support_fy", years)
    names = [f"{name}_{back}" for name in ("reports", "custody", "suspended") for back in range(1, HISTORY_YEARS + 1)]
    here = lambda n, back: (F.col("source") == n) & (F.col("support_fy") - F.col(YEAR) == back)
    return in_reach.groupBy("support_fy", PERSON).agg(
        *[F.log1p(F.coalesce(F.sum(F.when(here(n // HISTORY_YEARS, n % HISTORY_YEARS + 1), F.col("x"))), F.lit(0.0))).alias(name)
          for n, name in enumerate(names)]).where(" or ".join(f"{n} > 0" for n in names)), names


def support_propensity_comparison(spark: SparkSession, tables_dir: str, caliper: float = CALIPER) -> DataFrame:
    """Pair everyone first supported for homelessness in a year with somebody
    never supported who was as likely to be, going by reports, custody and
    suspensions in the three years before.

    Pairs differ by at most ``caliper`` standard deviations in the log-odds of
    support.  Writes the outcomes of both groups side by side, as
    ``matched_outcomes``."""
    out = scoped_dir(spark, "support_propensity", tables_dir)
    traits, names = _traits(spark, tables_dir)
    supported = tagged_pairs(spark, tables_dir, [HOMELESSNESS]).groupBy(PERSON).agg(F.min(YEAR).alias("first"))
    people = traits.join(supported, PERSON, "left").where("first is null or first = support_fy").withColumn(
        "supported", F.col("first").isNotNull().cast("int")).drop("first")
    people.write.mode("overwrite").parquet(f"{out}/people")
    people = spark.read.parquet(f"{out}/people")
    fitted = fit_logistic(people, "support_fy", "supported", names)
    model = spark.createDataFrame([(g, *c) for g, c in fitted.items()], ", ".join(["fy int", "b double", *[f"b_{n} double" for n in names]]))
    odds = sum((F.col(f"b_{n}") * F.col(n) for n in names), F.col("b"))
    (people.join(model, people["support_fy"] == model["fy"]).select("support_fy", PERSON, "supported", odds.alias("odds"))
     .write.mode("overwrite").parquet(f"{out}/scored"))
    scored = spark.read.parquet(f"{out}/scored")
    reach = scored.groupBy("support_fy").agg((caliper * F.stddev_pop("odds")).alias("reach"))
    pairs = match_nearby(scored.join(reach, "support_fy"), "support_fy", "supported", "odds", "reach", PERSON, out)
    score = scored.select("support_fy", PERSON, (1 / (1 + F.exp(-F.col("odds")))).alias("score"))
    theirs = score.select("support_fy", F.col(PERSON).alias("partner"), F.col("score").alias("comparison_score"))
    (pairs.join(score, ["support_fy", PERSON]).join(theirs, ["support_fy", "partner"], "left")
     .select("support_fy", PERSON, "score", F.col("partner").alias("comparison_ppn"), "comparison_score")
     .write.mode("overwrite").parquet(f"{out}/pairs"))
    matched = spark.read.parquet(f"{out}/pairs")
    _matched_outcomes(spark, tables_dir, matched).coalesce(1).write.mode("overwrite").parquet(f"{out}/matched_outcomes")
    return matched


def _matched_outcomes(spark: SparkSession, tables_dir: str, pairs: DataFrame) -> DataFrame:
    """Share of each matched group flagged per support year, outcome and year."""
    both = pairs.where("comparison_ppn is not null")
    members = both.select("support_fy", F.inline(F.array(F.struct(F.col(PERSON), F.lit(1).alias("supported")),
                                                         F.struct(F.col("comparison_ppn").alias(PERSON), F.lit(0).alias("supported")))))
    short = F.create_map(*[F.lit(v) for pair in SHORT.items() for v in pair])
    flags = tagged_pairs(spark, tables_dir, distinct=True).where(F.col("outcome") != HOMELESSNESS.code)
    counts = (members.join(flags.select(PERSON, YEAR, F.element_at(short, F.col("outcome")).alias("outcome")), PERSON)
              .groupBy("support_fy", "outcome", YEAR).agg(F.count_if(F.col("supported") == 1).alias("a"), F.count_if(F.col("supported") == 0).alias("b")))
    grid = spark.createDataFrame([(f, s, y) for f in range(SUPPORT_YEARS[0], SUPPORT_YEARS[1] + 1) for s in SHORT.values() if s != "hs"
                                  for y in range(f - HISTORY_YEARS, LAST_YEAR + 1)], f"support_fy int, outcome string, {YEAR} int")
    size = both.groupBy("support_fy").agg(F.count(F.lit(1)).alias("n_pairs"))
    share = lambda c: F.coalesce(F.col(c), F.lit(0)) / F.col("n_pairs")
    return grid.join(size, "support_fy").join(counts, ["support_fy", "outcome", YEAR], "left").select(
        "support_fy", "outcome", YEAR, "n_pairs", share("a").alias("supported_share"), share("b").alias("comparison_share"))
