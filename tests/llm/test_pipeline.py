"""The pipeline's stages on made-up documents with odd and repeated rows."""

import random

import pytest

import corpus_pipeline as pipeline

# Extra columns have names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size long, taken string, id int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = {"aa": ["the", "of", "and", "river", "stone", "walks", "green"], "bb": ["der", "und", "ist", "fluss", "grün", "geht", "mit"]}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "e"]) for _ in range(n))
    out = [(i, text("ab"[i % 2] * 2, 40), "ab"[i % 2] * 2, f"s{i % 3}" if i % 4 else None, i, "x", i) for i in range(60)]
    near = out[7][1] + " again"
    return out + [out[5]] * 30 + [(100, near, "bb", "s1", 0, None, None), (5, text("aa", 30), "aa", "s2", 1, "y", 1),
                                  (None, text("bb", 30), None, None, None, None, None), (101, None, "aa", "s1", 0, "x", 0),
                                  (102, "", "aa", "s1", 0, "x", 0), (103, "12 !?", None, "s1", 0, "x", 0)]


def stage(name, spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = dict(pipeline.STAGES)[name](spark, docs, "")
    assert got.columns == docs.columns
    return sorted(map(tuple, got.collect()), key=str)


def test_language_stage_drops_only_letterless_texts(spark, rows):
    assert stage("language", spark, rows) == sorted((r for r in rows if any(c.isalpha() for c in r[1] or "")), key=str)


def test_near_duplicate_stage_keeps_one_of_each(spark, rows):
    assert stage("near duplicates", spark, rows) == sorted(set(rows) - {r for r in rows if r[0] == 100}, key=str)


def test_mix_stage_repeats_rows_up_to_twice(spark, rows):
    got = stage("mix", spark, rows)
    assert all(0 < got.count(r) <= 2 * rows.count(r) for r in set(got)) and set(got) <= set(rows)
    words = lambda found: sum(len((r[1] or "").split()) for r in found)
    assert words(got) == pytest.approx(1.5 * words(rows), abs=4 * 40)


@pytest.mark.parametrize("name", ["language", "near duplicates", "secrets", "mix"])
def test_stages_take_empty_tables(spark, name):
    assert stage(name, spark, []) == []


def test_whole_pipeline(spark, rows, workdir):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/made-up/documents.parquet")
    got = pipeline.run(spark, f"{workdir}/made-up").toPandas()
    assert not got.empty and 100 not in set(got["doc_id"])
    assert got.groupby("sequence_id")["length"].sum().max() <= 2048
