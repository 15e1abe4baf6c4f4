"""Store a corpus as token ids in wavelet-matrix shards.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit
plane per bit of the ids, most significant first, each plane ordered by the
planes above it.  With the counts of ones before every block of a plane, a
shard answers, without unpacking all of it: which token is at a place, how often
a token occurs before a place, and where its n-th occurrence is.

A shard is one self-contained compressed blob (``content``), written in the
order of document ids as rows of a Parquet table, so Spark commits, places and
prunes the shards on any store.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personyear.llm.pieces import PieceTokenizer, slices

MAGIC = b"WMT1"
BLOCK = 512  # bits per entry of a plane's rank table
SHARD_TOKENS = 1 << 20
TEXT_BYTES = 16 << 20  # of texts encoded at once: more of them share more words, and take more memory


class TokenShard:
    """A wavelet matrix over ``size`` ids below 2 ** ``bits``."""

    def __init__(self, size: int, lengths: np.ndarray, planes: list[np.ndarray]):
        self.size, self.lengths, self.planes = size, lengths, planes  # planes: packed bits
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, lengths: np.ndarray) -> TokenShard:
        """From all ids of some documents, and the number of ids of each."""
        bits = max(1, int(ids.max(initial=0)).bit_length())
        rest, planes = ids.astype(np.uint16 if bits <= 16 else np.uint32), []
        for bit in reversed(range(bits)):
            ones = (rest & rest.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            rest = np.concatenate([rest[np.flatnonzero(m)] for m in (~ones, ones)])
        return cls(len(ids), np.asarray(lengths, np.uint32), planes)

    def dump(self) -> bytes:
        body = b"".join([self.lengths.tobytes(), *(p.tobytes() for p in self.planes)])
        packed = pa.compress(body, codec="zstd", asbytes=True)
        head = struct.pack("<QIBQ", self.size, len(self.lengths), len(self.planes), len(body))
        return MAGIC + head + struct.pack("<I", zlib.crc32(packed)) + packed

    @classmethod
    def load(cls, blob: bytes) -> TokenShard:
        size, docs, bits, length = struct.unpack_from("<QIBQ", blob, 4)
        packed = memoryview(blob)[29:]
        if blob[:4] != MAGIC or zlib.crc32(packed) != struct.unpack_from("<I", blob, 25)[0]:
            raise ValueError("not a token shard, or a damaged one")
        body = np.frombuffer(pa.decompress(packed, length, codec="zstd", asbytes=True), np.uint8)
        width = (size + 7) // 8
        planes = [body[4 * docs + i * width:4 * docs + (i + 1) * width] for i in range(bits)]
        return cls(size, body[:4 * docs].view(np.uint32), planes)

    def ids(self) -> np.ndarray:
        """All ids, by undoing the planes from the last to the first."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            zeros = self.size - np.count_nonzero(ones)
            up = np.empty_like(out)
            up[~ones] = out[:zeros]
            up[ones] = out[zeros:] | out.dtype.type(1 << bit)
            out = up
        return out

    def _rank(self, level: int, at: int) -> int:
        """Ones of a plane before place ``at``."""
        if self._ranks is None:
            self._ranks = [np.concatenate([[0], np.cumsum(np.add.reduceat(
                np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), BLOCK // 8)))]) if len(p) else np.zeros(1, np.int64)
                for p in self.planes]
        block = at // BLOCK
        tail = np.unpackbits(self.planes[level][block * BLOCK // 8:(at + 7) // 8], count=at - block * BLOCK)
        return int(self._ranks[level][block]) + int(np.count_nonzero(tail))

    def token(self, at: int) -> int:
        """The id at place ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at >> 3]) >> (7 - (at & 7)) & 1
            before = self._rank(level, at)
            at = self.size - self._rank(level, self.size) + before if one else at - before
            value = value << 1 | one
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where ``token``'s occurrences before ``end`` lie below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - self._rank(level, self.size)
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before place ``end`` (or all)."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def select(self, token: int, n: int) -> int:
        """The place of occurrence ``n`` (from 0) of ``token``."""
        if not 0 <= n < self.count(token):
            raise IndexError(n)
        low, high = 0, self.size  # the shortest prefix with n + 1 occurrences
        while low < high:
            mid = (low + high) // 2
            low, high = (low, mid) if self.count(token, mid) > n else (mid + 1, high)
        return low - 1


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = SHARD_TOKENS,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the shards to
    ``path`` in ascending document id order.

    Null texts count as empty and hold only ``end_id``; null ids come first and
    repeated ids stay repeated.  A document is never cut, so a very long one
    makes a shard of its own size.  Columns: ``part`` and ``shard`` (order of
    the shards), ``before`` (ids before the shard in its part), ``n_tokens``,
    ``ids`` (of the documents) and ``content``.  No documents give no shards.
    """
    kind = docs.schema[id_col].dataType
    ordered = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer.shared(tokenizer_path)
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        shard = before = part = 0

        def flush() -> pa.RecordBatch:
            nonlocal shard, before
            ids, lengths = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            names = pa.concat_arrays([h[2] for h in held])
            held.clear()
            row = {"part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                   "before": pa.array([before], pa.int64()), "n_tokens": pa.array([len(ids)], pa.int64()),
                   "ids": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                   "content": pa.array([TokenShard.build(ids, lengths).dump()], pa.binary())}
            shard, before = shard + 1, before + len(ids)
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            for cut in slices(batch, max(1, len(batch) * TEXT_BYTES // max(1, batch.nbytes))):
                ids, sizes = tokenizer.encode(cut["text"])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                ends = np.cumsum(sizes)
                borders = [0, *(np.flatnonzero(np.diff(ends // shard_tokens)) + 1), len(ends)]
                for first, last in zip(borders, borders[1:]):
                    some = ids[ends[first] - sizes[first]:ends[last - 1]]
                    if held and sum(len(h[0]) for h in held) + len(some) > shard_tokens:
                        yield flush()
                    held.append((some, sizes[first:last], cut["id"][first:last]))
        if held:
            yield flush()

    (ordered.mapInArrow(encode, f"part int, shard int, before long, n_tokens long, ids array<{kind.simpleString()}>, content binary")
     .write.parquet(path))


def _with_start(store: DataFrame) -> DataFrame:
    """The shards with ``start``: ids in all shards before.  The running sum is
    over one row per part."""
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return store.join(parts.select("part", before.alias("offset")), "part").withColumn("start", F.col("offset") + F.col("before"))


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: id, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit)."""
    store = spark.read.parquet(path)
    kind = store.schema["ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, names, blob in zip(batch["start"].to_pylist(), batch["ids"], batch["content"]):
                shard = TokenShard.load(blob.as_py())
                data, ends = memoryview(shard.ids().astype("<u4")).cast("B"), np.cumsum(shard.lengths, dtype=np.int64)
                begins = ends - shard.lengths
                yield pa.RecordBatch.from_pydict({
                    id_col: names.values, "start": pa.array(start + begins), "n_tokens": pa.array(shard.lengths.astype(np.int64)),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins, ends)], pa.int64())})

    return _with_start(store).select("start", "ids", "content").mapInArrow(
        decode, f"`{id_col}` {kind.simpleString()}, start long, n_tokens long, ids_crc32 long")


def find_token(spark: SparkSession, path: str, token: int, id_col: str = "doc_id") -> DataFrame:
    """(document id, ``place`` in it) for every occurrence of ``token``, from
    the shards' own select, without decoding them."""
    store = spark.read.parquet(path)
    kind = store.schema["ids"].dataType.elementType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, blob in zip(batch["ids"], batch["content"]):
                shard = TokenShard.load(blob.as_py())
                places = np.array([shard.select(token, n) for n in range(shard.count(token))], np.int64)
                ends = np.cumsum(shard.lengths, dtype=np.int64)
                doc = np.searchsorted(ends, places, "right")
                yield pa.RecordBatch.from_pydict({id_col: names.values.take(pa.array(doc)),
                                                  "place": pa.array(places - (ends - shard.lengths)[doc])})

    return store.select("ids", "content").mapInArrow(search, f"`{id_col}` {kind.simpleString()}, place long")
