"""Pack documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, what attention within each document costs).  Pieces go in
order of length, longest first, each to the open sequence that fits it best
under all three; only if none has room does a new sequence open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personyear.llm.pieces import PieceTokenizer, slices
from personyear.llm.scratch import Scratch


class Capacity(NamedTuple):
    tokens: int = 2048
    documents: int = 512
    attention: int = 2048 * 2048

    def load(self, length: int) -> np.ndarray:
        """What a piece takes, as shares of the capacities."""
        return np.array([length / self.tokens, 1 / self.documents, length * length / self.attention])


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity(), rule: str = "norm",
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of every piece.

    Of the sequences with room in every dimension, ``rule`` picks by weighted
    shares: ``norm`` the one whose residual is smallest with the piece in it,
    ``dot`` the one whose residual has the largest dot product with the piece.
    """
    w = np.array(weights)
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room = np.empty((3, 1024))  # of the open sequences
    number, used = np.empty(1024, np.int64), np.empty(1024, np.int64)
    live = opened = 0
    shortest = capacity.load(int(lengths.min())) if len(lengths) else None
    for piece in order:
        length = int(lengths[piece])
        load = capacity.load(length)
        free = room[:, :live]
        after = free - load[:, None]
        fits = np.flatnonzero(after.min(axis=0) >= -1e-12) if live else []
        if len(fits):
            if rule == "dot":
                at = fits[np.argmax((w * load) @ free[:, fits])]
            else:
                at = fits[np.argmin(w @ after[:, fits] ** 2)]
        else:
            if live == room.shape[1]:
                room = np.concatenate([room, np.empty_like(room)], axis=1)
                number, used = (np.concatenate([a, np.empty_like(a)]) for a in (number, used))
            at, live = live, live + 1
            room[:, at], number[at], used[at] = 1.0, opened, 0
            opened += 1
        bins[piece], offsets[piece] = number[at], used[at]
        used[at] += length
        room[:, at] -= load
        if (room[:, at] < shortest - 1e-12).any():  # nothing fits any more: close it
            live -= 1
            room[:, at], number[at], used[at] = room[:, live], number[live], used[live]
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and cut what is longer than
    ``longest``: (id, piece, start, length, ids_crc32)."""
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer.shared(tokenizer_path)
        for batch in batches:
            for cut in slices(batch):
                ids, sizes = tokenizer.encode(cut["text"])
                data = memoryview(np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")).cast("B")
                sizes = sizes + 1
                count = -(-sizes // longest)
                row = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * longest
                length = np.minimum(longest, sizes[row] - start)
                begin = (np.cumsum(sizes) - sizes)[row] + start
                yield pa.RecordBatch.from_pydict({
                    "id": cut["id"].take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(begin, length)], pa.int64())})
        tokenizer.forget()

    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: Capacity = Capacity(),
                   group: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    A document is cut only if it is longer than a sequence.  Pieces are dealt
    evenly into groups of about ``group`` and packed group by group; a group
    leaves at most a few of its thousands of sequences part empty.  Null and
    empty texts are a lone ``end_id``; repeated rows are packed one by one.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.write(token_pieces(docs, tokenizer_path, end_id, capacity.tokens, id_col, text_col), "pieces")
    groups = max(1, round(pieces.count() / group))
    kind = pieces.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            rows = pa.Table.from_batches(held)
            bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
            numbers = (rows["part"].to_numpy().astype(np.int64) << 40) + bins
            yield from (rows.drop_columns("part").append_column("sequence_id", pa.array(numbers))
                        .append_column("offset", pa.array(offsets)).to_batches())

    # Dealt in turn rather than by a key, so no key can crowd a group.
    return (pieces.repartition(groups).withColumn("part", F.spark_partition_id())
            .mapInArrow(pack, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
