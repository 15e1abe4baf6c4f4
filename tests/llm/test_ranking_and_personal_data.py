"""Ranked search, target resampling and personal data against plain versions,
on rows made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from personyear.llm import lexical, personal, resampling
from personyear.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, id string, score string, rank string"
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts whose words differ in frequency, then odd ones."""
    rng = random.Random(3)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 60}"
    texts = [" ".join(word() for _ in range(rng.choice([3, 19, 20, 25, 80]))) for _ in range(160)]
    texts += ["", None, " \n", "W1 w1;w2\x00É é", "中文 w3", "w2 " * 5000]
    out = list(enumerate(texts, 5))
    return out + out[:3] + [(None, texts[0]), (-7, texts[4]), (1 << 62, texts[9])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The other columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def queries(spark):
    texts = ["w1 w2 w3 w1", "w5 w40 w1 w2 w9 w9 w9", "nowhere", "", None, "É 中文 w59 w58 w57 w2 w1", " ".join(f"w{n}" for n in range(1, 60))]
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def ranked(rows, queries, k):
    """Every document scored for every query."""
    bags = [Counter(terms(t)) for _, t in rows]
    n, size = sum(map(bool, bags)), sum(sum(b.values()) for b in bags)
    out = set()
    for item, text in queries:
        scores = []
        for (doc, _), bag in zip(rows, bags):
            score = 0
            for term, times in Counter(terms(text)).items():
                if term in bag:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in b for b in bags) + 1)))
                    length = 100 - 25 + 25 * sum(bag.values()) * n // size
                    score += times * weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 12 * length))
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        out |= {(item, rank, doc if known else None, -score) for rank, (score, known, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("k", [5, 500])
def test_search_ranks_as_scoring_everything_does(spark, workdir, rows, docs, queries, k):
    lexical.write_index(docs, f"{workdir}/index")
    got = lexical.search(spark, f"{workdir}/index", queries, k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert set(map(tuple, got.collect())) == ranked(rows, [tuple(q) for q in queries.collect()], k)


def test_search_in_groups_of_queries(spark, workdir, rows, docs, queries, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 10)
    lexical.write_index(docs, f"{workdir}/index")
    got = lexical.search(spark, f"{workdir}/index", queries, 5)
    assert set(map(tuple, got.collect())) == ranked(rows, [tuple(q) for q in queries.collect()], 5)


def test_shards_are_read_one_at_a_time(spark, workdir, docs, monkeypatch):
    monkeypatch.setattr(lexical, "SHARD_DOCUMENTS", 10)
    lexical.write_index(docs.coalesce(1), f"{workdir}/index")
    groups = [file.row_group(n).num_rows for file in map(pq.read_metadata, Path(f"{workdir}/index").glob("*.parquet"))
              for n in range(file.num_row_groups)]
    assert len(groups) > 10 and set(groups) == {1}


def test_search_without_documents_or_queries(spark, workdir, docs, queries):
    lexical.write_index(docs.limit(0), f"{workdir}/none")
    assert lexical.search(spark, f"{workdir}/none", queries).count() == 0
    lexical.write_index(docs, f"{workdir}/index")
    assert lexical.search(spark, f"{workdir}/index", queries.limit(0)).count() == 0


def test_pairs_bound_tighter_than_single_terms():
    corpus = lexical.Corpus(documents=6, terms=60)
    import pyarrow as pa
    # Two terms that are strong in different documents, and never in one.
    row = {"ids": pa.array(range(6)), "sizes": np.full(6, 10), "terms": pa.array(["a", "b"]), "starts": np.array([0, 3, 6]),
           "places": np.array([0, 1, 2, 3, 4, 5]), "times": np.array([1, 2, 9, 1, 2, 9])}
    asked = lexical.Queries([0], [np.array([0, 1])], [np.array([1, 1])], pa.array(["a", "b"]), np.array([500, 500]))
    shard = lexical.Shard(row, asked, corpus)
    bounds = shard.rest_bounds(asked.terms[0], asked.times[0])
    assert bounds[0] == shard.most[0] < shard.most[0] + shard.most[1]
    places, scores = shard.best(0, 2, 0)
    assert places.tolist() == [2, 5] and scores[0] == scores[1] == shard.most[0]


def resampled(rows, target, percent, least):
    bucket = lambda text: [zlib.crc32(t.encode()) % 10_000 for t in terms(text)]
    source, wanted = Counter(b for _, t in rows for b in bucket(t)), Counter(b for t in target for b in bucket(t))
    s, w = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * w)))
    out = []
    for doc, text in rows:
        found = bucket(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = percent * len(order) // 100
    return Counter([(*r, n if n <= drawn else None) for n, r in enumerate(order, 1)] + [(*r, None) for r in out if r[1] < least])


@pytest.mark.parametrize("percent", [10, 100])
def test_resampling(docs, queries, rows, percent):
    got = resampling.resample(docs, queries, percent)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == resampled(rows, [r["text"] for r in queries.collect()], percent, 20)


def test_resampling_without_rows(docs, queries):
    assert resampling.resample(docs.limit(0), queries).count() == 0
    assert resampling.resample(docs, queries.limit(0)).count() == docs.count()


@pytest.mark.parametrize("span", [0, 5000, 1 << 63])
def test_radix_rank_sorts(spark, span, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 4)  # many blocks for few rows
    rng = random.Random(span)
    keys = [(rng.randint(-span, max(span - 1, 0)), rng.choice([3, 3, 3, 70_000])) for _ in range(300)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(5)
    got = resampling.radix_rank(table, [F.col("b"), F.col("a")], Scratch(spark, "radix-test")).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 301))
    assert [(r["b"], r["a"]) for r in sorted(got, key=lambda r: r["rank"])] == sorted((b, a) for a, b in keys)


# Made-up personal data: reserved domains, test card numbers, invented phone numbers.
CARD, OTHER_CARD = "4111111111111111", "5500005555555559"
PERSONAL = [
    "Write to jane.doe7@mail.example.org or call +1 (202) 555-0143 today.",
    f"Paid with {CARD} from 192.0.2.17.", f"Cards {CARD} {OTHER_CARD} together.", "a@b a@b.c@d.ef @x.yz ..@-.-",
    "999.1.1.1 1.2.3.4.5.6.7.8 01.002.0003.4", "+1 2 +49 (30) 1234-5678-99- +12345678901234567", "4111 1111-1111 1111 4111111111111112",
    "", None, " \n", "é" * 50 + " x@y.zz", "1" * 5000, "a" * 5000 + "@", "no marks at all",
    "Account jane.doe7 belongs to jane.doe7@mail.example.org, as jane.doe7 said.",
]


def plain_patterns(text):
    """The four patterns as stated, searched one by one."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(c) * (1 + n % 2), 10)) for n, c in enumerate(reversed(s))) % 10 == 0

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), n, m.end()) for n, (p, valid) in enumerate(kinds) for m in re.finditer(p, text) if valid(m[0]))


def test_patterns_as_stated():
    rng = random.Random(1)
    mixed = ["".join(rng.choice(["1", "23", "4", ".", "-", " ", "+", "@", "a", "b.c", "(", ")"]) for _ in range(60)) for _ in range(3000)]
    for text in [t for t in PERSONAL if t] + mixed:
        assert personal.find_patterns(text) == plain_patterns(text), text


def test_personal_data(spark):
    table = spark.createDataFrame([(n, t, "clash", "clash", "clash") for n, t in enumerate(PERSONAL * 4)] + [(None, PERSONAL[0]) + ("x",) * 3], SCHEMA)
    got = personal.find_personal_data(table, personal.fit_labels(table)).collect()
    assert len(got) == 4 * len(PERSONAL) + 1
    for r in got:
        text = PERSONAL[(r["doc_id"] or 0) % len(PERSONAL)] or ""
        base = plain_patterns(text)
        joined = [f"{personal.KINDS[k]}:{s}:{e}" for s, k, e in base]
        assert [r[f"n_{k}"] for k in personal.KINDS] == [sum(b[1] == n for b in base) for n in range(4)]
        assert r["base_sha256"] == hashlib.sha256(",".join(joined).encode()).hexdigest()
        spans = r["spans"].split(",") if r["spans"] else []
        assert set(joined) <= set(spans) and len(spans) == len(joined) + r["n_added"]
    found = {r["doc_id"]: r["spans"] for r in got}
    assert found[2] == "card:6:22,card:23:39"  # one run of 32 digits to the pattern
    assert found[14] == "email:8:17,email:29:55,email:60:69"  # the account goes by its address
    assert found[13] == ""


def test_personal_data_without_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert personal.find_personal_data(table, personal.fit_labels(table)).count() == 0


def test_message_passing_finds_the_likeliest_labels():
    """Against every labelling of a small tree, where messages are exact."""
    rng = np.random.default_rng(0)
    size = personal.NONE + 1
    model = personal.LabelModel({f"{n} a": rng.integers(0, 9, size).astype(float) for n in range(4)}, rng.integers(0, 9, (size, size)).astype(float),
                                rng.integers(0, 9, (size, size)).astype(float))
    tokens = [personal.Token(0, 0, "1" * n + "x" if n else "x") for n in (1, 2, 3, 1)]
    graph = personal.Graph(np.zeros(4, np.int64), tokens, np.full(4, personal.NONE), np.array([[0, 1], [1, 2]]), np.array([[1, 3]]))
    node = np.array([model.shapes.get(personal.shape(t.text), model.unseen) for t in tokens])
    total = (node[0][:, None, None, None] + node[1][:, None, None] + node[2][:, None] + node[3]
             + model.chain[:, :, None, None] + model.chain[None, :, :, None] + model.skips[None, :, None, :])
    weight = np.exp(total - total.max())
    want = [int(weight.sum(axis=tuple(a for a in range(4) if a != n)).argmax()) for n in range(4)]
    assert model.infer(graph, rounds=40).tolist() == want
