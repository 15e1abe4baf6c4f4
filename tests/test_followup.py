"""Running totals, logistic regression and matching against plain versions, on
rows made up here."""
import random
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from personyear.operators.running import rank_in_groups, running
from personyear.plans.followup import fit_logistic, match_nearby, support_propensity_comparison
from personyear.session import scoped_dir

from datapaths import data_dir


def test_running_total_of_a_group_over_many_tasks(spark, workdir):
    rng = random.Random(1)
    rows = [(None if n % 50 == 0 else "hot" if n % 3 else f"g{n % 7}", rng.randint(0, 40), n, rng.randint(-3, 3)) for n in range(600)]
    table = spark.createDataFrame(rows, "g string, t int, n int, v long")
    for total, fold, combine in ((F.sum, lambda a, b: a + b, None), (F.max, max, lambda a, b: F.greatest(a, b))):
        got = running(table, ["g"], ["t", "n"], "v", "so_far", f"{workdir}/{total.__name__}", total, combine).collect()
        for group in {r[0] for r in rows}:
            mine = sorted(r[1:] for r in rows if r[0] == group)
            want = dict(zip([r[1] for r in mine], accumulate((r[2] for r in mine), fold)))
            assert {r["n"]: r["so_far"] for r in got if r["g"] == group} == want
    earlier = running(table, ["g"], ["t", "n"], "v", "so_far", f"{workdir}/before", F.max, lambda a, b: F.greatest(a, b), before=True)
    assert earlier.where("so_far is null").count() == len({r[0] for r in rows})


def test_ranks_split_ties(spark, workdir):
    table = spark.createDataFrame([(1, 5)] * 200 + [(2, 5), (2, 4)], "g int, x int")
    got = rank_in_groups(table, ["g"], ["x"], "rank", f"{workdir}/ranks").collect()
    assert sorted(r["rank"] for r in got if r["g"] == 1) == list(range(1, 201))
    assert {(r["x"], r["rank"]) for r in got if r["g"] == 2} == {(4, 1), (5, 2)}


def newton(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b = b + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(b)), x.T @ (y - p) - b)
    return b


def test_logistic_fit_maximises(spark):
    rng = np.random.default_rng(0)
    x = np.concatenate([np.ones((400, 1)), rng.exponential(size=(400, 2)) * [1, 30]], axis=1)
    y = (rng.random(400) < 1 / (1 + np.exp(2 - x[:, 1]))).astype(int)
    group = np.arange(400) % 2
    y[group == 1] = x[group == 1, 1] > 1  # separable: only the penalty bounds these
    table = spark.createDataFrame([(int(g), int(v), *map(float, r[1:])) for g, v, r in zip(group, y, x)], "g int, y int, a double, b double")
    fitted = fit_logistic(table, "g", "y", ["a", "b"])
    for g in (0, 1):
        assert np.allclose(fitted[g], newton(x[group == g], y[group == g]), atol=1e-7)


def check_matches(odds, sides, pairs, reach):
    """Pairs are near, nobody is used twice, and who is alone has no one left."""
    assert set(pairs) == {k for k, s in sides.items() if s == 1}
    used = [p for p in pairs.values() if p is not None]
    assert len(used) == len(set(used)) and all(sides[p] == 0 for p in used)
    assert all(abs(odds[k] - odds[p]) <= reach + 1e-9 for k, p in pairs.items() if p is not None)
    free = [odds[k] for k, s in sides.items() if s == 0 and k not in set(used)]
    assert all(abs(odds[k] - o) > reach - 1e-9 for k, p in pairs.items() if p is None for o in free)


def test_matching_leaves_no_near_pair_unmatched(spark, workdir):
    rng = random.Random(4)
    for turn, spread in enumerate((0.5, 3, 40)):
        people = {f"p{n}": (rng.choice([1.0, rng.gauss(0, spread)]), int(rng.random() < (0.3, 0.5, 0.7)[turn])) for n in range(250)}
        table = spark.createDataFrame([(1, k, o, s, 0.25) for k, (o, s) in people.items()], "g int, k string, o double, s int, r double")
        got = match_nearby(table, "g", "s", "o", "r", "k", f"{workdir}/{turn}").collect()
        check_matches({k: v[0] for k, v in people.items()}, {k: v[1] for k, v in people.items()}, {r["k"]: r["partner"] for r in got}, 0.25)


def test_support_comparison(spark):
    folder = data_dir("sf0.001")
    rows = support_propensity_comparison(spark, folder).collect()
    out = scoped_dir(spark, "support_propensity", folder)
    people = spark.read.parquet(f"{out}/people").toPandas()
    traits = people.drop(columns=["support_fy", "ppn", "supported"]).columns
    assert len(traits) == 9 and rows
    for year, group in people.groupby("support_fy"):
        x, y = np.c_[np.ones(len(group)), group[traits].to_numpy()], group["supported"].to_numpy()
        odds = dict(zip(group["ppn"], x @ newton(x, y)))
        mine = [r for r in rows if r["support_fy"] == year]
        assert all(abs(1 / (1 + np.exp(-odds[r["ppn"]])) - r["score"]) < 1e-9 for r in mine)
        check_matches(odds, dict(zip(group["ppn"], y)), {r["ppn"]: r["comparison_ppn"] for r in mine}, 0.2 * np.std(list(odds.values())))
    shares = spark.read.parquet(f"{out}/matched_outcomes")
    assert shares.where("supported_share between 0 and 1 and comparison_share between 0 and 1").count() == shares.count() == 78
