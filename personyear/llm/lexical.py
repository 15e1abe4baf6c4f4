"""Rank documents for text queries, exactly, without scoring most of them.

The index is a table of shards: for some thousands of documents each, the places
of every term.  A shard answers a query term by term, rarest first, and stops
taking in new documents as soon as the terms left can't lift one among the best
(MaxScore).  Common terms come last, and their separate maxima would add up to
far more than any document has.  So terms next to each other in that order are
paired: for every pair in the queries a shard intersects the two lists once and
keeps the highest joint impact, and what is left is bounded by pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from personyear.llm.pieces import slices
from personyear.llm.scratch import Scratch
from personyear.llm.terms import cut_terms

SHARD_DOCUMENTS = 2500  # at most; a shard is one row of the index
BLOCK_TERMS = 500_000  # query terms that are looked up at a time


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the term lists of all documents to ``path``, a row per shard.

    ``ids`` and ``sizes`` (terms) are those of the shard's documents in ascending
    order of id; ``terms[i]`` occurs in the documents ``places[starts[i]:starts[i + 1]]``
    and as often as ``times`` says.  Null texts have no terms.  Every shard is a row
    group of its own, as readers hold all rows of a group at once.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (cut for whole in batches for cut in slices(whole, SHARD_DOCUMENTS)):
            batch = batch.take(pc.sort_indices(batch["id"], null_placement="at_start"))
            terms, size = cut_terms(batch["text"]), len(batch)
            row = np.repeat(np.arange(size), terms.lengths)
            # Sorted by term, then by document; equal ones are counted.
            both = np.sort(terms.codes.astype(np.int64) * size + row)
            first = np.flatnonzero(np.diff(both, prepend=-1))
            times = np.diff(first, append=len(both))
            code, place = np.divmod(both[first], max(size, 1))
            starts = np.searchsorted(code, np.arange(len(terms.values) + 1))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_pydict({
                "ids": one(batch["id"]), "sizes": one(pa.array(terms.lengths, pa.int64())),
                "terms": one(terms.values.cast(pa.string())), "starts": one(pa.array(starts, pa.int32())),
                "places": one(pa.array(place, pa.int32())), "times": one(pa.array(times, pa.int32()))})

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(index, f"ids array<{kind}>, sizes array<bigint>, terms array<string>, starts array<int>, places array<int>, times array<int>")
     .write.option("parquet.block.row.count.limit", 1).parquet(path))


class Corpus(NamedTuple):
    """What scores need to know of all documents."""

    documents: int  # with a term
    terms: int

    def weight(self, holders: int) -> int:
        """Of a term that ``holders`` documents have."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def impacts(self, weight: int, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term adds to documents that have it ``times`` among their ``sizes`` terms."""
        length = 75 + 25 * sizes * self.documents // max(self.terms, 1)
        times = times.astype(np.int64)
        return weight * (1_000_000_000 * times // (1000 * times + 12 * length))


class Queries(NamedTuple):
    """Queries with their terms by number, heaviest first."""

    ids: list
    terms: list[np.ndarray]
    times: list[np.ndarray]
    names: pa.Array  # of the terms
    weights: np.ndarray


def pair_bound(a: int, b: int, joint: int, times_a: int, times_b: int) -> int:
    """The most that two terms with maxima ``a`` and ``b`` add to one document, if
    no document gets more than ``joint`` from one of each."""
    both = min(times_a, times_b)
    return both * max(joint, a, b) + (times_a - both) * a + (times_b - both) * b


class Shard:
    """A shard's documents, and its lists of the queries' terms."""

    def __init__(self, row: dict, queries: Queries, corpus: Corpus):
        sizes, starts = row["sizes"], row["starts"]
        self.size, self.queries = len(sizes), queries
        at = pc.index_in(queries.names, row["terms"])
        self.places: list[np.ndarray] = []
        self.impacts: list[np.ndarray] = []
        for weight, n in zip(queries.weights.tolist(), at.to_pylist()):
            cut = slice(0, 0) if n is None else slice(starts[n], starts[n + 1])
            places = row["places"][cut]
            self.places.append(places)
            self.impacts.append(corpus.impacts(weight, row["times"][cut], sizes[places]))
        self.most = [int(i.max(initial=0)) for i in self.impacts]
        self._joint: dict[tuple[int, int], int] = {}

    def joint(self, a: int, b: int) -> int:
        """The highest joint impact of two terms, from their intersection."""
        if (a, b) not in self._joint:
            some, left, right = np.intersect1d(self.places[a], self.places[b], assume_unique=True, return_indices=True)
            self._joint[a, b] = int((self.impacts[a][left] + self.impacts[b][right]).max(initial=0)) if len(some) else 0
        return self._joint[a, b]

    def rest_bounds(self, terms: np.ndarray, times: np.ndarray) -> list[int]:
        """The most that the terms from each one on add to a document."""
        out = [0] * (len(terms) + 1)
        for n in reversed(range(len(terms))):
            a = int(terms[n])
            out[n] = out[n + 1] + int(times[n]) * self.most[a]
            if n + 1 < len(terms):
                b = int(terms[n + 1])
                pair = pair_bound(self.most[a], self.most[b], self.joint(a, b), int(times[n]), int(times[n + 1]))
                out[n] = min(out[n], out[n + 2] + pair)
        return out

    def best(self, query: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the query's ``k`` best documents here, best first,
        as far as they reach ``least``; equal scores by place."""
        terms, times = self.queries.terms[query], self.queries.times[query]
        bounds = self.rest_bounds(terms, times)
        scores = np.zeros(self.size, np.int64)
        least, taken = max(least, 1), 0
        while taken < len(terms) and bounds[taken] >= least:  # new documents may still get there
            scores[self.places[terms[taken]]] += times[taken] * self.impacts[terms[taken]]
            taken += 1
            if taken & (taken - 1) == 0 and self.size > k:  # what k documents have already is a bar for all
                least = max(least, int(np.partition(scores, self.size - k)[self.size - k]))
        found = np.flatnonzero((scores > 0) & (scores + bounds[taken] >= least))
        sums = scores[found]
        for n in range(taken, len(terms)):
            if not len(found):
                break
            places, impacts = self.places[terms[n]], self.impacts[terms[n]]
            if len(places):
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                sums = sums + np.where(places[at] == found, times[n] * impacts[at], 0)
            if len(found) > k:
                least = max(least, int(np.partition(sums, len(sums) - k)[len(sums) - k]))
            hopeful = sums + bounds[n + 1] >= least
            found, sums = found[hopeful], sums[hopeful]
        order = np.lexsort((found, -sums))[:k]
        order = order[sums[order] >= least]
        return found[order], sums[order]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The index's rows, numbers as arrays and texts as Arrow arrays."""
    for batch in batches:
        for n in range(len(batch)):
            row = {name: batch[name][n].values for name in batch.schema.names}
            yield {k: v if k in ("ids", "terms") else v.to_numpy() for k, v in row.items()}


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, times) of every query."""
    kind = queries.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = cut_terms(batch["text"])
            yield pa.RecordBatch.from_pydict({"id": batch["id"].take(pa.array(np.repeat(np.arange(len(batch)), terms.lengths))),
                                              "term": terms.values.take(pa.array(terms.codes)).cast(pa.string())})

    return (queries.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, f"id {kind}, term string")
            .groupBy("id", "term").agg(F.count(F.lit(1)).alias("times")))


def _holders(index: DataFrame, names: pa.Array) -> np.ndarray:
    """How many documents have each of the terms."""
    shared = index.sparkSession.sparkContext.broadcast(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for row in _shards(batches):
            at = pc.index_in(shared.value, row["terms"])
            some = np.flatnonzero(at.is_valid())
            n = at.drop_null().to_numpy()
            total[some] += row["starts"][n + 1] - row["starts"][n]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(some), "n": pa.array(total[some])})

    out = np.zeros(len(names), np.int64)
    for term, n in index.select("terms", "starts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _load_queries(rows: list, index: DataFrame, corpus: Corpus) -> Queries:
    names = pa.array(sorted({r["term"] for r in rows}), pa.string())
    number = {t: n for n, t in enumerate(names.to_pylist())}
    weights = np.array([corpus.weight(n) for n in _holders(index, names).tolist()], np.int64)
    by_query: dict = {}
    for r in rows:
        by_query.setdefault(r["id"], []).append((number[r["term"]], r["times"]))
    terms, times = [], []
    for pairs in by_query.values():
        pairs.sort(key=lambda p: (-weights[p[0]], p[0]))
        terms.append(np.array([p[0] for p in pairs], np.int64))
        times.append(np.array([p[1] for p in pairs], np.int64))
    return Queries(list(by_query), terms, times, names, weights)


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 20, query_id: str = "item_id", query_text: str = "text",
           id_col: str = "doc_id") -> DataFrame:
    """The ``k`` best documents of every query from the index at ``path``: query
    id, ``rank`` from 1, document id and ``score``.

    Documents that score 0 are left out, equal scores go by ascending id, and
    repeated rows are ranked one by one.  Texts of queries with the same id count
    as one query; those without terms have no rows.  Queries are read in groups of about
    :data:`BLOCK_TERMS` terms, which is what the Spark driver and each worker hold.
    """
    index = spark.read.parquet(path)
    total = index.select(F.expr("size(filter(sizes, s -> s > 0))").alias("d"),
                         F.expr("aggregate(sizes, 0L, (a, s) -> a + s)").alias("t")).agg(F.sum("d"), F.sum("t")).first()
    corpus = Corpus(total[0] or 0, total[1] or 0)
    scratch = Scratch(spark, "search")
    terms = scratch.write(_query_terms(queries, query_id, query_text), "queries")
    groups = -(-terms.count() // BLOCK_TERMS)
    kinds = terms.schema["id"].dataType, index.schema["ids"].dataType.elementType
    found = spark.createDataFrame([], f"query {kinds[0].simpleString()}, id {kinds[1].simpleString()}, score long")
    for group in range(groups):
        rows = terms.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect()
        found = found.unionAll(_search_group(index, _load_queries(rows, index, corpus), corpus, k, found.schema))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score"))


def _search_group(index: DataFrame, queries: Queries, corpus: Corpus, k: int, schema) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(queries)
    query_type = to_arrow_type(schema["query"].dataType)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = np.zeros((len(queries.ids), k), np.int64)  # scores from this task's earlier shards
        for row in _shards(batches):
            shard = Shard(row, queries, corpus)
            numbers, places, scores = [], [], []
            for n in range(len(queries.ids)):
                at, score = shard.best(n, k, int(best[n].min()))
                if len(at):
                    best[n] = np.sort(np.concatenate([best[n], score]))[-k:]
                    numbers.append(np.full(len(at), n))
                    places.append(at)
                    scores.append(score)
            if numbers:
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array(queries.ids, query_type).take(pa.array(np.concatenate(numbers))),
                    "id": row["ids"].take(pa.array(np.concatenate(places))), "score": pa.array(np.concatenate(scores))})

    return index.mapInArrow(look_up, schema)
