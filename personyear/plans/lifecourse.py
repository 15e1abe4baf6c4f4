"""What persons go through over the years: common pathways and typical histories."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personyear.operators.indicators import PERSON, YEAR
from personyear.operators.versions import union_all
from personyear.plans.linkage import SHORT, tagged_pairs
from personyear.plans.outcomes import OUTCOMES, prepared_outcome
from personyear.session import scoped_dir

MOST_DAYS_BETWEEN = 365
LEAST_SHARE = 0.005
GROUPS = 8


# --- pathways through the services --------------------------------------------------

def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (ppn, service, day) of the records that current indicators count."""
    parts = []
    for code, o in OUTCOMES.items():
        start = F.to_date(F.col(o.extract.start_col))
        parts.append(prepared_outcome(spark, tables_dir, o, current=True).records.select(
            PERSON, F.lit(SHORT[code]).alias("service"), F.unix_date(start).alias("day")).dropna())
    return union_all(parts).distinct()


def _one_step_on(ends: DataFrame, contacts: DataFrame, most_days: int) -> DataFrame:
    """The days on which persons end a pathway one service longer.

    ``ends`` has every day on which a person can end a pathway: the latest end
    before a contact decides whether it is near enough.  A person has at most one
    row per service and day, however many records there are."""
    followed = ends.select(PERSON, "pathway", "service").distinct()
    following = (followed.withColumnRenamed("service", "last").join(contacts, PERSON).where("service <> last")
                 .select(PERSON, "pathway", "service", "day", F.lit(0).alias("ends")))
    rows = following.unionByName(ends.select(PERSON, "pathway", "service", "day", F.lit(1).alias("ends")))
    before = Window.partitionBy(PERSON, "pathway").orderBy("day", "ends").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("ends") == 1, F.col("day"))).over(before)
    return (rows.withColumn("latest", latest).where(f"ends = 0 and day - latest <= {int(most_days)}")
            .select(PERSON, F.concat("pathway", F.lit(">"), "service").alias("pathway"), "service", "day"))


def service_pathways(spark: SparkSession, tables_dir: str, least_share: float = LEAST_SHARE,
                     most_days: int = MOST_DAYS_BETWEEN) -> DataFrame:
    """Common pathways of people through police, homelessness, custody and
    suspension contacts: orders of services, each within a year of the last, that
    at least 0.5% of people with any contact follow.

    Pathways grow by one service at a time, and only common ones grow further, as
    whoever follows a longer one follows its beginning too."""
    out = scoped_dir(spark, "service_pathways", tables_dir)
    _contacts(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/contacts")
    contacts = spark.read.parquet(f"{out}/contacts")
    persons = contacts.select(F.count_distinct(PERSON)).first()[0]
    ends, found, steps = contacts.withColumn("pathway", F.col("service")), [], 1
    while True:
        steps += 1
        _one_step_on(ends, contacts, most_days).write.mode("overwrite").parquet(f"{out}/ends_{steps}")
        ends = spark.read.parquet(f"{out}/ends_{steps}")
        (ends.groupBy("pathway").agg(F.count_distinct(PERSON).alias("n_persons")).where(F.col("n_persons") >= least_share * persons)
         .withColumn("n_steps", F.lit(steps)).write.mode("overwrite").parquet(f"{out}/common_{steps}"))
        common = spark.read.parquet(f"{out}/common_{steps}")
        found.append(common)
        if common.isEmpty():
            break
        ends = ends.join(common.select("pathway"), "pathway", "left_semi")
    return union_all(found).select("pathway", "n_steps", "n_persons", (F.col("n_persons") / F.lit(float(max(persons, 1)))).alias("share"))


# --- typical histories --------------------------------------------------------------

def _first_centres(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++: each next centre is drawn by its squared distance from the last ones."""
    chosen = [rng.choice(len(points), p=weights / weights.sum())]
    near = ((points - points[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        odds = near * weights
        chosen.append(rng.choice(len(points), p=odds / odds.sum()))
        near = np.minimum(near, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen].astype(float)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    far = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["flags"].to_numpy(zero_copy_only=False)).astype(float) if len(batch) else np.zeros((0, 1))


def _means(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre, the weighted sum of the points nearest to it, and their weight."""
    group, sums = _nearest(points, centres)[0], np.zeros((len(centres), points.shape[1] + 1))
    np.add.at(sums, group, np.column_stack([points, np.ones(len(points))]) * weights[:, None])
    return sums


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    held = sums[:, -1:]
    return np.where(held > 0, sums[:, :-1] / np.maximum(held, 1), centres)


def group_points(points: DataFrame, k: int, starts: int = 40, sample: int = 10_000, seed: int = 1) -> np.ndarray:
    """The centres of ``k`` groups of ``flags`` (arrays of 0 and 1), weighted by ``n_persons``.

    k-means.  The Spark driver settles many starts on a sample, the ``sample`` points of
    most persons, and the tightest one is then moved on over all points until it
    stands still.  Each such round sends one sum per centre to the driver."""
    first = points.orderBy(F.col("n_persons").desc(), "flags").limit(sample).collect()
    drawn, weights = np.array([r["flags"] for r in first], float), np.array([r["n_persons"] for r in first], float)
    k, rng, settled = min(k, len(drawn)), np.random.default_rng(seed), []
    for n in range(starts):
        centres, last = _first_centres(drawn, weights, k, rng), None
        while last is None or np.abs(centres - last).max() > 1e-12:
            centres, last = _moved(centres, _means(drawn, weights, centres)), centres
        settled.append((float(_nearest(drawn, centres)[1] @ weights), n, centres))
    for _, _, centres in sorted(settled)[:5]:
        while True:
            sums = _all_means(points, centres)
            moved = _moved(centres, sums)
            if np.abs(moved - centres).max() <= 1e-12:
                break
            centres = moved
        if sums[:, -1].min() > 0:
            return centres
    raise RuntimeError("no start settled with persons in every group")


def _all_means(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """:func:`_means` over a table."""
    k, size = len(centres), centres.shape[1] + 1

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size))
        for batch in batches:
            rows, weight = _points(batch), batch["n_persons"].to_numpy().astype(float)
            for at in range(0, len(rows), 10_000):
                sums += _means(rows[at:at + 10_000], weight[at:at + 10_000], centres)
        yield pa.RecordBatch.from_pydict({"grp": pa.array(range(k), pa.int32()), "sums": pa.array(sums.tolist(), pa.list_(pa.float64()))})

    rows = points.mapInArrow(total, "grp int, sums array<double>").groupBy("grp").agg(*[F.sum(F.get("sums", F.lit(n))) for n in range(size)])
    out = np.zeros((k, size))
    for group, *row in rows.collect():
        out[group] = row
    return out


def life_course_groups(spark: SparkSession, tables_dir: str, groups: int = GROUPS) -> DataFrame:
    """People's outcome histories, counted, and which of eight typical life courses
    each is nearest to.  Writes the groups' sizes and shares flagged per outcome
    and year as ``life_courses``.

    Histories are grouped, not persons: there are far fewer of them."""
    out = scoped_dir(spark, "life_courses", tables_dir)
    years = [(code, y) for code, o in OUTCOMES.items() for y in range(o.lo, o.hi + 1)]
    flag = lambda code, y: F.max(((F.col("outcome") == code) & (F.col(YEAR) == y)).cast("int"))
    people = tagged_pairs(spark, tables_dir).groupBy(PERSON).agg(F.array(*[flag(*y) for y in years]).alias("flags"))
    people.groupBy("flags").agg(F.count(F.lit(1)).alias("n_persons")).write.mode("overwrite").parquet(f"{out}/histories")
    histories = spark.read.parquet(f"{out}/histories")
    text, at = [], 1
    for code, o in OUTCOMES.items():
        text.append(F.array_join(F.slice("flags", at, o.hi - o.lo + 1), "").alias(SHORT[code]))
        at += o.hi - o.lo + 1
    if histories.isEmpty():
        return histories.select(*text, "n_persons", F.lit(1).alias("group_id"))
    centres = group_points(histories, groups)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = _nearest(_points(batch), centres)[0] if len(batch) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group + 1, pa.int32())], [*batch.schema.names, "group_id"])

    histories.mapInArrow(assign, "flags array<int>, n_persons long, group_id int").write.mode("overwrite").parquet(f"{out}/grouped")
    grouped = spark.read.parquet(f"{out}/grouped")
    share = lambda n: F.sum(F.get("flags", F.lit(n)) * F.col("n_persons")) / F.sum("n_persons")
    (grouped.groupBy("group_id").agg(F.sum("n_persons").alias("n_persons"),
                                     *[share(n).alias(f"{SHORT[code]}_{y}") for n, (code, y) in enumerate(years)])
     .coalesce(1).write.mode("overwrite").parquet(f"{out}/life_courses"))
    return grouped.select(*text, "n_persons", "group_id")
