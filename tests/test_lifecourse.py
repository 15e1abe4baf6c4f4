"""Pathways, typical histories, breaks in reporting and stored summaries against
plain versions."""
import itertools
import math
import random

import duckdb
import numpy as np
import pytest

from personyear.plans import duckdb_sql as sql
from personyear.plans.lifecourse import life_course_groups, service_pathways
from personyear.plans.linkage import outcome_combination_estimates, person_fy_panel
from personyear.plans.services import agency_reporting_breaks, find_breaks
from personyear.session import scoped_dir

from datapaths import data_dir


def duck(folder):
    con = duckdb.connect()
    for t in ("victim_reports", "homeless_support", "jj_admissions", "school_suspensions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_pathways_as_followed_person_by_person(spark):
    folder = data_dir("odd")
    people = {}
    for ppn, service, day in duck(folder).execute(sql.SERVICE_CONTACTS).fetchall():
        people.setdefault(ppn, {}).setdefault(service, set()).add(day)
    found, common = {}, [(s,) for s in ("dv", "hs", "jj", "sus")]
    ends = {(p, (s,)): days for p, by in people.items() for s, days in by.items()}
    while common:
        longer = {}
        for (person, path), days in ends.items():
            for service, contacts in people[person].items():
                reached = {d for d in contacts if any(1 <= d - e <= 365 for e in days)}
                if path in common and service != path[-1] and reached:
                    longer[person, (*path, service)] = reached
        ends = longer
        counts = {}
        for _, path in ends:
            counts[path] = counts.get(path, 0) + 1
        common = [p for p, n in counts.items() if n >= 0.005 * len(people)]
        found |= {">".join(p): (len(p), counts[p], counts[p] / len(people)) for p in common}
    got = {r["pathway"]: tuple(r)[1:] for r in service_pathways(spark, folder).collect()}
    assert got == found and len(got) > 10


def test_life_courses(spark):
    folder = data_dir("sf0.001")
    rows = life_course_groups(spark, folder).collect()
    panel = {}
    for r in sorted(person_fy_panel(spark, folder).collect(), key=lambda r: r["fy_start"]):
        texts = panel.setdefault(r["ppn"], dict(dv="", hs="", jj="", sus=""))
        for name in texts:
            texts[name] += "" if r[name] is None else str(r[name])
    want = {}
    for texts in panel.values():
        want[tuple(texts.values())] = want.get(tuple(texts.values()), 0) + 1
    assert {tuple(r)[:4]: r["n_persons"] for r in rows} == want
    flags = np.array([[int(c) for c in "".join(tuple(r)[:4])] for r in rows], float)
    weight, group = np.array([r["n_persons"] for r in rows], float), np.array([r["group_id"] for r in rows])
    assert set(group) == set(range(1, 9))
    centres = np.array([np.average(flags[group == g], axis=0, weights=weight[group == g]) for g in range(1, 9)])
    far = ((flags[:, None] - centres) ** 2).sum(axis=2)
    assert (far[np.arange(len(rows)), group - 1] <= far.min(axis=1) * (1 + 1e-6) + 1e-12).all()
    written = spark.read.parquet(f"{scoped_dir(spark, 'life_courses', folder)}/life_courses").orderBy("group_id").toPandas()
    assert np.allclose(written.drop(columns=["group_id", "n_persons"]), centres) and written["n_persons"].sum() == len(panel)


def cost(series, cuts):
    total = 2 * math.log(len(series)) * len(cuts)
    for a, b in itertools.pairwise([0, *cuts, len(series)]):
        mean = sum(series[a:b]) / (b - a)
        total += sum(2 * x * math.log(x / mean) for x in series[a:b] if x)
    return total


def test_breaks_are_the_cheapest_of_all():
    rng = random.Random(6)
    for _ in range(60):
        series = [rng.choice([0, 0, 1, 9, 30]) if rng.random() < 0.3 else 5 * (n > 4) for n in range(rng.randint(1, 10))]
        every = [c for k in range(len(series)) for c in itertools.combinations(range(1, len(series)), k)]
        least = min(cost(series, c) for c in every)
        assert find_breaks(np.array(series)) == list(min((c for c in every if cost(series, c) <= least + 1e-9), key=lambda c: (len(c), c)))


def test_agency_breaks(spark):
    folder = data_dir("odd")
    counts = {}
    for agency, month in duck(folder).execute(sql.NEW_SUPPORT_BY_MONTH).fetchall():
        counts.setdefault(agency, [0] * 84)[month] += 1
    want = set()
    for agency, series in counts.items():
        cuts = [0, *find_breaks(np.array(series)), 84]
        for a, b, c in zip(cuts, cuts[1:], cuts[2:]):
            month = b + 6
            want.add((agency, f"{2013 + month // 12}-{month % 12 + 1:02d}-01", round(sum(series[a:b]) / (b - a), 9), round(sum(series[b:c]) / (c - b), 9)))
    got = {(r[0], str(r[1]), round(r[2], 9), round(r[3], 9)) for r in agency_reporting_breaks(spark, folder).collect()}
    assert got == want and got


@pytest.mark.parametrize("scale", ["odd"])
def test_combinations_from_stored_summaries(spark, scale):
    folder = data_dir(scale)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in outcome_combination_estimates(spark, folder).collect()}
    want = {r[:4]: r[4:] for r in duck(folder).execute(sql.OUTCOME_COMBINATIONS).fetchall()}
    assert len(got) == 378 and got.keys() == want.keys()
    for key, exact in want.items():
        assert all(abs(a - b) <= 0.02 * exact[0] for a, b in zip(got[key], exact))
