"""Draw the documents that look most like a target text collection.

Words are hashed into buckets.  An array holds what each bucket speaks for: its
log share among the target's words over that among the documents' words.  A
document weighs the mean over its words; with Gumbel noise added, the highest
scores are a sample without replacement in proportion to the weights.

Scores are ranked by a radix sort, least significant digit first.  Each pass is a
stable counting sort: rows counted per digit and block, the counts summed up to
where every digit of every block begins, and each row placed from there on.  No
task ever sorts more than a block, and no row is compared with those elsewhere.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personyear.llm.scratch import Scratch
from personyear.llm.terms import cut_terms

DIGIT_BITS = 12
BLOCK_BITS = 16  # rows of a block, as a power of two


def _buckets(values: pa.Array, buckets: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(v.encode()) % buckets for v in values.to_pylist()), np.int64, len(values))


def bucket_counts(docs: DataFrame, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket.  One row per bucket
    reaches the Spark driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            terms = cut_terms(batch["text"])
            per_value = np.bincount(terms.codes, minlength=len(terms.values))
            np.add.at(total, _buckets(terms.values, buckets), per_value)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(some), "n": pa.array(total[some])})

    out = np.zeros(buckets, np.int64)
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a word of each bucket adds, in thousandths of a natural logarithm;
    every bucket counts one word more than it has."""
    s, t = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())],
                    np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n_features``, ``weight``): a document's words and their mean gain,
    rounded down; 0 without words."""
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            terms = cut_terms(batch["text"])
            ends = np.cumsum(terms.lengths)
            sums = np.concatenate([[0], np.cumsum(gain[_buckets(terms.values, len(gain))][terms.codes])])
            weight = (sums[ends] - sums[ends - terms.lengths]) // np.maximum(terms.lengths, 1)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "n_features": pa.array(terms.lengths.astype(np.int64)),
                                              "weight": pa.array(weight)})

    return slim.mapInArrow(weigh, "id long, n_features long, weight long")


def _unsigned(key: int) -> int:
    return key + (1 << 63)


def radix_rank(rows: DataFrame, keys: list[Column], scratch: Scratch, out_col: str = "rank") -> DataFrame:
    """``rows`` with their place, from 1, in the ascending order of ``keys``
    (whole numbers, never null; the first weighs most).

    Rows with equal keys get different places, in any order.  Only digits in
    which keys can differ take a pass, so small ranges of keys take few.
    """
    names = [f"_key{n}" for n in range(len(keys))]
    now = scratch.write(rows.select("*", *[k.cast("long").alias(n) for k, n in zip(keys, names)],
                                    F.monotonically_increasing_id().alias("_place")), "unsorted")
    ends = now.agg(*[f(n) for n in names for f in (F.min, F.max)]).first()
    written = "unsorted"
    for n, name in reversed(list(enumerate(names))):
        low, high = ends[2 * n], ends[2 * n + 1]
        varying = 0 if low is None else (_unsigned(low) ^ _unsigned(high)).bit_length()
        for shift in range(0, varying, DIGIT_BITS):
            flipped = F.col(name).bitwiseXOR(F.lit(-1 << 63)) if varying == 64 else F.col(name)
            digit = F.shiftrightunsigned(flipped, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            now = scratch.write(_counting_pass(now.withColumn("_digit", digit)), f"{name}-{shift}")
            scratch.drop(written)
            written = f"{name}-{shift}"
    if written == "unsorted":  # all keys are equal, so any numbering will do
        now = _counting_pass(now.withColumn("_digit", F.lit(0).cast("long")))
    return now.withColumn(out_col, F.col("_place") + 1).drop("_place", *names)


def _counting_pass(rows: DataFrame) -> DataFrame:
    """Place rows by ``_digit``, those of equal digits in their present order."""
    rows = rows.withColumn("_block", F.shiftright("_place", BLOCK_BITS))
    counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per digit, so this sum in one task is small.
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n")).select("_digit", before(Window.orderBy("_digit")).alias("_first"))
    starts = (counts.select("_digit", "_block", before(Window.partitionBy("_digit").orderBy("_block")).alias("_begin"))
              .join(digits, "_digit").select("_digit", "_block", (F.col("_first") + F.col("_begin")).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place")) - 1
    return (rows.withColumn("_within", within).join(starts, ["_digit", "_block"])
            .withColumn("_place", F.col("_start") + F.col("_within")).drop("_digit", "_block", "_start", "_within"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score`` and its
    ``rank`` in the draw, null where it isn't drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn, those of
    the highest scores; ties go to smaller ids, null ids last.  The noise comes
    from ``seed`` and the id (a null one counts as empty text), so repeated rows
    have equal scores and are drawn one by one.  Ids must be whole numbers.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs, buckets, text_col), bucket_counts(target, buckets, text_col))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((drawn.cast("long") + 0.5) / 4294967296)))
    scored = scratch.write(weigh_documents(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise), "scored")
    long_enough = F.col("n_features") >= least_words
    best, size = scored.where(long_enough).agg(F.max("score"), F.count(F.lit(1))).first()
    ranked = radix_rank(scored.where(long_enough), [F.lit(best or 0) - F.col("score"), F.col("id").isNull().cast("long"),
                                                    F.coalesce("id", F.lit(0))], scratch)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= percent * size // 100, F.col("rank")))
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).withColumnRenamed("id", id_col)
