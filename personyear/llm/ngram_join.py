"""Link documents with near-equal word n-gram sets, by PartEnum signatures.

Two sets of Jaccard similarity t or more differ in at most a share
(1 - t) / (1 + t) of their summed sizes.  The domain of n-grams is cut into groups
of three parts, and every subset of two parts of a group is a signature: what a set
holds there.  Two sets without a signature in common differ in two parts of every
group, and there are more groups than they could fill so.  Sets of one size band use
the same parts.

Then, without losing a link:

1. Signatures that only one distinct set has are dropped.
2. ``need`` counts the signatures that a set must share with any partner.  Sets
   sharing fewer leave, and of the others the ``need - 1`` most common signatures
   are ignored: this is where text that much of the corpus quotes drops out.
3. What still shares a signature forms families.  Their sets are fetched and
   compared exactly, in blocks, skipping pairs that are connected already.

Documents with equal sets are one set throughout.  Signatures travel packed in
arrays, a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personyear.llm.components import connected_components
from personyear.llm.scratch import Scratch
from personyear.llm.shingles import mix, shingle_sets

PARTS = 3  # of a group; a signature leaves one of them out
BUCKET_SIGNATURES = 3_000_000  # what a task sorts at once
BLOCK_SETS, BLOCK_SHINGLES = 4096, 2_000_000  # what half a comparison holds
_U = np.uint64
_HEAD = np.dtype([("key", "i8"), ("tag", "i4"), ("need", "i4"), ("count", "i4")])
_SHARED = np.dtype([("key", "i8"), ("sig", "u8"), ("tag", "i4"), ("need", "i4"), ("common", "i4")])
_KEPT = np.dtype([("sig", "u8"), ("key", "i8"), ("common", "i8")])


class Similarity:
    """Size bands and group counts for a Jaccard threshold in percent."""

    def __init__(self, percent: int = 80):
        self.percent = percent
        tops = [4]
        while tops[-1] < 1 << 40:
            tops.append(tops[-1] * 8 // 5 + 1)
        self.tops = np.array(tops)
        self.groups = self.apart(2 * self.tops) * 5 // 8 + 2

    def apart(self, sizes):
        """The most members in which two sets of these summed sizes may differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> list[int]:
        """Where a set meets its partners: its own band, and the next one if a
        larger partner may be there."""
        own = int(np.searchsorted(self.tops, size))
        return [own, own + 1] if size * 100 // self.percent > self.tops[own] else [own]

    def matches(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= self.percent * (len(a) + len(b) - both)

    def signatures(self, members: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(tag, need, signatures) for a set of sorted hashes.  A partner with
        the same tag shares at least ``need`` of them.  If parts are left empty
        so that ``need`` isn't positive, another cut of the domain is added."""
        size = len(members)
        for band in self.bands(size):
            parts = PARTS * int(self.groups[band])
            differ = int(self.apart(size + min(int(self.tops[band]), size * 100 // self.percent)))
            cut = 0
            while True:
                h = np.sort(mix(members + _U(cut))) if cut else members
                part = ((h >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)
                tag = band * 1000 + cut
                need, found = _subsets(part, mix(h ^ _U(0x5851F42D4C957F2D)), differ)
                yield tag, need, mix(found[0] ^ mix(found[1] * _U(1 << 20) + _U(tag)))
                if need > 0:
                    break
                cut += 1


def _subsets(part: np.ndarray, hashes: np.ndarray, differ: int) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """The sum of hashes in every subset of a group's parts that leaves one out,
    and the subset's number; empty ones are skipped.  Also, in how many groups a
    set that differs in ``differ`` members must have a subset in common."""
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    part, sums = part[begins], np.add.reduceat(hashes, begins)
    new = np.diff(part // PARTS, prepend=-1) > 0
    group, row = part[new] // PARTS, np.cumsum(new) - 1
    held, filled = np.zeros((len(group), PARTS), _U), np.zeros((len(group), PARTS), np.int64)
    held[row, part % PARTS], filled[row, part % PARTS] = sums, 1
    others = filled.sum(axis=1, keepdims=True) - filled > 0
    # One member is enough to change a group with one filled part, others take two.
    single = int((filled.sum(axis=1) == 1).sum())
    need = len(group) - min(differ, single) - max(0, differ - single) // 2
    number = group[:, None] * PARTS + np.arange(PARTS)
    return need, ((held.sum(axis=1, keepdims=True, dtype=_U) - held)[others], number[others].astype(_U))


def set_key(members: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(members ^ _U(0x2545F4914F6CDD1D)).sum(dtype=_U) + _U(len(members))]))[0].view(np.int64))


def _pack(bucket: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
    """Rows as one byte string per bucket."""
    order = np.argsort(bucket, kind="stable")
    bucket, rows = bucket[order], rows[order]
    begins = np.flatnonzero(np.diff(bucket, prepend=-1))
    return pd.DataFrame({"bucket": bucket[begins], "rows": [p.tobytes() for p in np.split(rows, begins[1:])] if len(rows) else []})


def _unpack(column: pd.Series, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of equal neighbours in sorted columns."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    begins = np.flatnonzero(new)
    return begins, np.diff(np.append(begins, len(new)))


def _families(base: DataFrame, shingle: int, similarity: Similarity, buckets: int) -> DataFrame:
    """(a, b): keys of sets that may be similar, each family of them connected."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                heads, sigs = [], [np.zeros(0, _U)]
                for members in shingle_sets(batch["text"].slice(at, 1000), shingle):
                    if len(members) >= 4:  # smaller sets are similar only if equal
                        key = set_key(members)
                        for tag, need, found in similarity.signatures(members):
                            heads.append((key, tag, need, len(found)))
                            sigs.append(found)
                head, sig = np.array(heads, _HEAD), np.concatenate(sigs)
                owner = np.repeat(np.arange(len(head)), head["count"])
                bucket = (sig % _U(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                begins, lengths = _runs(bucket[order])
                out = {"bucket": [], "heads": [], "rows": []}
                for a, n in zip(begins, lengths):
                    part = order[a:a + n]
                    counts = np.bincount(owner[part], minlength=len(head))
                    mine = head[counts > 0].copy()
                    mine["count"] = counts[counts > 0]
                    out["bucket"].append(int(bucket[part[0]]))
                    out["heads"].append(mine.tobytes())
                    out["rows"].append(sig[part].tobytes())
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(out["bucket"], pa.int64()), "heads": pa.array(out["heads"], pa.binary()),
                                                  "rows": pa.array(out["rows"], pa.binary())})

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        """Signatures of two sets or more, dealt by set."""
        head, sig = _unpack(rows["heads"], _HEAD), _unpack(rows["rows"], _U)
        # Copies of a set, from any document, count once.
        order = np.lexsort((head["tag"], head["key"]))
        once = np.zeros(len(head), bool)
        once[order[_runs(head["key"][order], head["tag"][order])[0]]] = True
        owner = np.repeat(np.arange(len(head), dtype=np.int32), head["count"])
        take = once[owner]
        owner, sig = owner[take], sig[take]
        order = np.argsort(sig)
        begins, lengths = _runs(sig[order])
        common = np.repeat(lengths, lengths)
        order, common = order[common > 1], common[common > 1]
        out = np.empty(len(order), _SHARED)
        for name in ("key", "tag", "need"):
            out[name] = head[name][owner[order]]
        out["sig"], out["common"] = sig[order], common
        return _pack(out["key"] % buckets, out)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        """Of sets that share enough, all but their most common signatures."""
        all_ = _unpack(rows["rows"], _SHARED)
        all_ = all_[np.lexsort((all_["sig"], -all_["common"], all_["tag"], all_["key"]))]
        begins, lengths = _runs(all_["key"], all_["tag"])
        rank = np.arange(len(all_)) - np.repeat(begins, lengths)
        shared = np.repeat(lengths, lengths)
        popular = np.repeat(np.add.reduceat(all_["common"], begins, dtype=np.int64) if len(begins) else [], lengths)
        keep = (shared >= all_["need"]) & (rank >= all_["need"] - 1)
        out = np.empty(int(keep.sum()), _KEPT)
        out["sig"], out["key"], out["common"] = all_["sig"][keep], all_["key"][keep], popular[keep]
        return _pack((out["sig"] % _U(buckets)).astype(np.int64), out)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Every set of a signature with the one that shares most."""
        all_ = _unpack(rows["rows"], _KEPT)
        all_ = all_[np.lexsort((all_["key"], -all_["common"], all_["sig"]))]
        begins, lengths = _runs(all_["sig"])
        pairs = pd.DataFrame({"a": all_["key"][np.repeat(begins, lengths)], "b": all_["key"]})
        return pairs[pairs["a"] != pairs["b"]].drop_duplicates()

    packed = "bucket long, rows binary"
    return (base.select("text").mapInArrow(sign, "bucket long, heads binary, rows binary")
            .groupBy("bucket").applyInPandas(share, packed)
            .groupBy("bucket").applyInPandas(choose, packed)
            .groupBy("bucket").applyInPandas(link, "a long, b long"))


def similar_in_block(keys: np.ndarray, sets: list[np.ndarray], side: np.ndarray, similarity: Similarity) -> list[tuple[int, int]]:
    """Links that connect what is similar in a block.  ``side`` is 0 or 1: pairs
    are between the sides, or all if there's one side.

    Parities of hashed members differ in no more places than the sets do, so
    most pairs are ruled out by counting bits."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    words = max(1, 1 << int(2 * sizes.max() - 1).bit_length()) // 64 or 1
    parity = np.zeros((len(sets), words), _U)
    for i, members in enumerate(sets):
        spot = mix(members) % _U(words * 64)
        np.bitwise_xor.at(parity[i], (spot >> _U(6)).astype(np.int64), _U(1) << (spot & _U(63)))
    group, links = np.arange(len(sets)), []
    split = side.min() != side.max()
    for i in range(len(sets)):
        rest = np.flatnonzero((group != group[i]) & ((side != side[i]) if split else True))
        rest = rest[rest > i]
        limit = similarity.apart(sizes[i] + sizes[rest])
        rest = rest[np.abs(sizes[rest] - sizes[i]) <= limit]
        if not len(rest):
            continue
        limit = similarity.apart(sizes[i] + sizes[rest])
        rest = rest[np.bitwise_count(parity[rest] ^ parity[i]).sum(axis=1, dtype=np.int64) <= limit]
        for j in rest:
            if group[i] != group[j] and similarity.matches(sets[i], sets[j]):
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
    return links


def join_similar(docs: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` (distinct runs of ``shingle``
    words) and ``component_id``, the smallest id reachable by links.

    Two documents link when their sets' Jaccard similarity is ``percent`` or
    more.  A text of fewer words is one run.  Null, empty and blank texts link
    with nothing.  Repeated ids keep a row each.
    """
    scratch = Scratch(docs.sparkSession, "ngrams")
    similarity = Similarity(percent)
    base = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = base.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_key(s) if len(s) else None)
                     for at in range(0, len(batch), 1000) for s in shingle_sets(batch["text"].slice(at, 1000), shingle)]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "n": pa.array([f[0] for f in found], pa.int64()),
                                              "key": pa.array([f[1] for f in found], pa.int64())})

    sizes = scratch.write(base.mapInArrow(measure, f"id {kind}, n long, key long"), "sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    families = connected_components(_families(base, shingle, similarity, 1 + int(0.9 * total / BUCKET_SIGNATURES)))

    chosen = (sizes.where("id is not null").groupBy("key").agg(F.min("id").alias("id")).join(families.withColumnRenamed("node", "key"), "key")
              .select("id", "key", F.col("component").alias("family")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                cut = batch.slice(at, 1000)
                rows = [(family, band, key, len(s), s.tobytes())
                        for s, key, family in zip(shingle_sets(cut["text"], shingle), cut["key"].to_pylist(), cut["family"].to_pylist())
                        if len(s) and set_key(s) == key for band in similarity.bands(len(s))]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("family", pa.int64()), ("band", pa.int32()), ("key", pa.int64()), ("n", pa.int64()), ("members", pa.binary())])
    sets = scratch.write(base.join(chosen, "id").select("text", "key", "family")
                         .mapInArrow(fetch, "family long, band int, key long, n long, members binary")
                         .dropDuplicates(["key", "band"]), "sets")  # an id may be repeated
    blocks = (sets.groupBy("family", "band").agg(F.count("*").alias("c"), F.sum("n").alias("s")).where("c > 1")
              .select("family", "band", F.greatest(F.ceil(F.col("c") / BLOCK_SETS), F.ceil(F.col("s") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    mine = F.pmod(F.col("key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    work = (sets.join(blocks, ["family", "band"]).withColumn("mine", mine).select("*", other.alias("other"))
            .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = similar_in_block(rows["key"].to_numpy(), [np.frombuffer(m, _U) for m in rows["members"]],
                                 (rows["mine"] != rows["low"]).to_numpy().astype(int), similarity)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = work.groupBy("family", "band", "low", "high").applyInPandas(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "key")
    firsts = (sizes.where("key is not null").groupBy("key").agg(F.min("id").alias("first")).join(groups, "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    least = firsts.groupBy("component").agg(F.min("first").alias("least"))
    named = firsts.join(least, "component").select("key", "least")
    return sizes.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
