"""Count tables for publication, with small counts hidden for good.

A school's suspensions of both types add up to its total, and the schools to the
line of all schools.  So a hidden count can follow from published ones, and others
must be hidden with it.

Think of each line and each of the three types as a point, and of every hidden
count as a link between its line and its type.  Sums give a hidden count away
exactly if its link is the only way between its two ends.  Lines with the same
hidden types are alike in this, so a year comes down to how many lines there are
of each kind, and what to add is decided on those few numbers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personyear.operators.indicators import YEAR
from personyear.plans.services import suspensions_per_school_fy
from personyear.session import scoped_dir

TYPES = ("All", "Long", "Short")
SMALL = (1, 4)
ALIKE = 3  # more lines of one kind than this change nothing

# A kind of line: the types of its small counts and of all its hidden ones, as bits.
Kind = tuple[int, int]


def given_away(lines: list[int]) -> list[tuple[int, int]]:
    """The hidden counts that follow from the others, as (line, type), where
    ``lines`` has each line's hidden types as bits."""
    links = [(n, t) for n, hidden in enumerate(lines) for t in range(3) if hidden >> t & 1]

    def joined(left_out: tuple[int, int]) -> bool:
        reached, before = {("line", left_out[0])}, 0
        while len(reached) > before:
            before = len(reached)
            for n, t in links:
                ends = {("line", n), ("type", t)}
                if (n, t) != left_out and ends & reached:
                    reached |= ends
        return ("type", left_out[1]) in reached

    return [link for link in links if not joined(link)]


def is_safe(kinds: list[Kind]) -> bool:
    """Whether no small count of these lines is given away."""
    return not any(kinds[n][0] >> t & 1 for n, t in given_away([hidden for _, hidden in kinds]))


def is_least(kinds: list[Kind]) -> bool:
    """Whether publishing any one of the other hidden counts would give a small one away."""
    for n, (small, hidden) in enumerate(kinds):
        for t in range(3):
            if (hidden & ~small) >> t & 1 and is_safe([*kinds[:n], (small, hidden & ~(1 << t)), *kinds[n + 1:]]):
                return False
    return True


def what_to_hide(counts: dict[int, int]) -> tuple[dict[int, int], dict[tuple[int, int], int]]:
    """What to hide in a year with ``counts[small]`` lines of each set of small
    counts: by set, and by set and number for the few lines that differ.

    Lines with one small count hide a second.  Where no choice of it is enough,
    single lines hide more, and as few counts as will do."""
    sets = [s for s, n in counts.items() if n]
    rules: list[dict[int, int]] = [{}]
    for s in sets:
        second = [1 << t for t in range(3) if not s >> t & 1] if s.bit_count() == 1 else [0]
        rules = [{**rule, s: s | more} for rule in rules for more in second]
    names = [(s, n) for s in sets for n in range(min(counts[s], ALIKE))]
    for extra in range(2 * len(names) + 1):
        for rule in rules:
            lines = [(s, rule[s]) for s, _ in names]
            free = [(n, t) for n, (_, hidden) in enumerate(lines) for t in range(3) if not hidden >> t & 1]
            for added in combinations(free, extra):
                now = list(lines)
                for n, t in added:
                    now[n] = (now[n][0], now[n][1] | 1 << t)
                if is_safe(now) and is_least(now):
                    return rule, {name: hidden for name, (_, hidden), old in zip(names, now, lines) if hidden != old[1]}
    raise ValueError(f"no way to protect {counts}")


def check_safe(table: DataFrame) -> None:
    """Raise if a small count of ``table`` (fy_start, small, hidden) is given away."""
    years: dict[int, list[Kind]] = {}
    for year, small, hidden, n in table.groupBy(YEAR, "small", "hidden").agg(F.count(F.lit(1))).collect():
        years.setdefault(year, []).extend([(small, hidden)] * min(n, ALIKE))
    for year, kinds in years.items():
        if any(small & ~hidden for small, hidden in kinds) or not is_safe(kinds):
            raise ValueError(f"small counts of {year} could be worked out")


def suspension_counts_publishable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspensions per school, year and type, and for all schools together, without
    the counts from 1 to 4 and those that would give them away.

    The table is checked as written, before it is returned."""
    school = suspensions_per_school_fy(spark, tables_dir).where("school_id is not null").select(
        F.col(YEAR).cast("int").alias(YEAR), "school_id", F.col("n_suspensions").alias("All"), F.col("n_long").alias("Long"),
        (F.col("n_suspensions") - F.col("n_long")).alias("Short"))
    out = scoped_dir(spark, "suspension_counts", tables_dir)
    total = school.groupBy(YEAR).agg(F.lit(None).cast("long").alias("school_id"), *[F.sum(t).alias(t) for t in TYPES])
    small = sum((F.when(F.col(t).between(*SMALL), 1 << n).otherwise(0) for n, t in enumerate(TYPES)), F.lit(0))
    school.unionByName(total).withColumn("small", small).write.mode("overwrite").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")

    counts: dict[int, dict[int, int]] = {}
    for year, kind, n in lines.groupBy(YEAR, "small").agg(F.count(F.lit(1))).collect():
        counts.setdefault(year, {})[kind] = n
    first = F.row_number().over(Window.partitionBy(YEAR, "small").orderBy("school_id"))
    named = {(r[YEAR], r["small"], r["n"] - 1): r["school_id"]
             for r in lines.withColumn("n", first).where(F.col("n") <= ALIKE).select(YEAR, "small", "school_id", "n").collect()}
    rules, single = [], []
    for year, kinds in counts.items():
        rule, differing = what_to_hide(kinds)
        rules += [(year, kind, hidden) for kind, hidden in rule.items()]
        single += [(year, named[year, kind, n], hidden) for (kind, n), hidden in differing.items()]
    rule = spark.createDataFrame(rules, f"{YEAR} int, small int, by_rule int")
    single = spark.createDataFrame(single, "y int, s long, by_name int")
    hidden = (lines.join(rule, [YEAR, "small"]).join(single, (F.col(YEAR) == F.col("y")) & F.col("school_id").eqNullSafe(F.col("s")), "left")
              .withColumn("hidden", F.coalesce("by_name", "by_rule")))
    cells = F.inline(F.array(*[F.struct(F.lit(t).alias("suspension_type"), F.when(F.col("hidden").bitwiseAND(F.lit(1 << n)) == 0, F.col(t)).alias("n_published"))
                               for n, t in enumerate(TYPES)]))
    hidden.select(YEAR, "school_id", "small", cells).write.mode("overwrite").parquet(f"{out}/checked")
    table = spark.read.parquet(f"{out}/checked")
    bit = F.element_at(F.create_map(*[F.lit(v) for n, t in enumerate(TYPES) for v in (t, 1 << n)]), F.col("suspension_type"))
    check_safe(table.groupBy(YEAR, "school_id", "small").agg(F.sum(F.when(F.col("n_published").isNull(), bit).otherwise(0)).cast("int").alias("hidden")))
    return table.drop("small")
