"""What is hidden in published counts, against linear algebra over every sum."""
import random

import numpy as np
import pytest

from personyear.plans.publishing import SMALL, TYPES, is_least, is_safe, suspension_counts_publishable, what_to_hide
from personyear.plans.services import suspensions_per_school_fy

from datapaths import data_dir


def follows(hidden):
    """Which hidden counts, given as (line, type), the sums determine: those that no
    solution of the sums without published counts changes."""
    if not hidden:
        return set()
    cells = sorted(hidden)
    lines = sorted({n for n, _ in cells})
    sums = [[(1 if t == 0 else -1) * (n == line) for n, t in cells] for line in lines]
    sums += [[(1 if n else -1) * (t == kind) for n, t in cells] for kind in range(3)]  # line 0 is the total
    matrix = np.array(sums, float).reshape(-1, len(cells))
    rank = np.linalg.matrix_rank(matrix)
    return {c for c, unit in zip(cells, np.eye(len(cells))) if np.linalg.matrix_rank(np.vstack([matrix, unit])) == rank}


def test_links_say_what_sums_say():
    rng = random.Random(2)
    for _ in range(300):
        kinds = [(small := rng.randrange(8), small | rng.randrange(8)) for _ in range(rng.randint(1, 5))]
        small = {(n, t) for n, (s, _) in enumerate(kinds) for t in range(3) if s >> t & 1}
        hidden = {(n, t) for n, (_, h) in enumerate(kinds) for t in range(3) if h >> t & 1}
        safe = not small & follows(hidden)
        assert is_safe(kinds) == safe
        if safe:
            assert is_least(kinds) == all(small & follows(hidden - {c}) for c in hidden - small)


@pytest.mark.parametrize("seed", range(3))
def test_every_mix_of_lines_can_be_protected(seed):
    rng = random.Random(seed)
    for _ in range(40):
        counts = {s: rng.choice([0, 0, 1, 2, 9]) for s in (0, 2, 3, 4, 5, 6, 7)}
        if sum(counts.values()) < 2:
            continue
        rule, single = what_to_hide(counts)
        lines = [(s, single.get((s, n), rule[s])) for s, size in counts.items() for n in range(size)]
        assert is_safe(lines) and is_least(lines)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_table(spark, scale):
    folder = data_dir(scale)
    exact = {}
    for r in suspensions_per_school_fy(spark, folder).collect():
        for school in (r["school_id"], None):
            line = exact.setdefault(r["fy_start"], {}).setdefault(school, [0, 0, 0])
            for n, v in enumerate((r["n_suspensions"], r["n_long"], r["n_suspensions"] - r["n_long"])):
                line[n] += v
    got = {(r["fy_start"], r["school_id"], r["suspension_type"]): r["n_published"] for r in suspension_counts_publishable(spark, folder).collect()}
    assert set(got) == {(y, s, t) for y, lines in exact.items() for s in lines for t in TYPES}
    for year, lines in exact.items():
        names = sorted(lines, key=lambda s: (s is not None, s))
        small = {(n, t) for n, s in enumerate(names) for t in range(3) if SMALL[0] <= lines[s][t] <= SMALL[1]}
        hidden = {(n, t) for n, s in enumerate(names) for t in range(3) if got[year, s, TYPES[t]] is None}
        assert all(got[year, s, TYPES[t]] in (None, lines[s][t]) for s in names for t in range(3))
        assert small <= hidden and (len(hidden) > 150 or not small & follows(hidden))
        kinds = [(sum(1 << t for t in range(3) if (n, t) in small), sum(1 << t for t in range(3) if (n, t) in hidden)) for n in range(len(names))]
        assert is_safe(kinds)
