"""Work once per distinct word of a batch instead of once per word.

Most words of a text were seen before.  Texts are cut at spaces, the pieces are
numbered by their distinct value, and what a piece costs (its tokens, its
language scores) is computed per value and spread back with array operations.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED = 500_000  # values that a worker remembers between batches

_held: dict = {}


def held(key: object, make: Callable[[], object]):
    """What ``make`` returns, kept for the tasks that a Python worker runs in turn.

    A worker keeps one such object, whatever jobs it served before, so what it
    remembers is bounded by the largest of them: :data:`CACHED` values and a batch's.
    """
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Let a worker forget what it holds, before work that needs the memory."""
    _held.clear()


class Pieces(NamedTuple):
    starts: np.ndarray  # of each text's pieces; one more at the end
    codes: np.ndarray  # into values
    values: pa.Array


def cut_pieces(texts: pa.Array) -> Pieces:
    """The space-separated pieces of texts without nulls."""
    lists = pc.split_pattern(texts, pattern=" ")
    coded = lists.flatten().dictionary_encode()
    return Pieces(lists.offsets.to_numpy() - lists.offsets[0].as_py(), coded.indices.to_numpy(), coded.dictionary)


def slices(batch: pa.RecordBatch, size: int = 600) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that what is computed per word stays small."""
    for at in range(0, len(batch), size):
        yield batch.slice(at, size)


def _joined(left: pa.Array | pa.Scalar, right: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(left, right, pa.scalar(b"", right.type))


# Letters and ASCII punctuation, whose border every split pattern respects.
_LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_MARKS = """!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"""
_WHITE = r"\x09-\x0d\x1c-\x1f\x{85}\pZ"


class PieceTokenizer:
    """Encodes texts with a tokenizer file, each distinct word once.

    The ids equal ``Tokenizer.encode(text, add_special_tokens=False).ids``.
    A cut at a space is safe unless white space is on both sides of it, as
    split patterns keep one space with the word that follows; texts with such
    spaces, or with a special token's string, are encoded as a whole.  Marks
    after a word are encoded apart, so ``word``, ``word,`` and ``word.`` share work.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # New words that match ``joined`` are encoded many at a time, as one text.  ``edge`` tells them
        # apart again: tokens that begin with a word's space or, if spaces are dropped, that end a word.
        vocab = self.tokenizer.get_vocab()
        spaced, bare = (self.tokenizer.encode(t, add_special_tokens=False).tokens for t in (" a", "a"))
        self.leads, end = spaced != bare, getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.joined = f"^ [^{_WHITE}]" if self.leads else f"^ [{_LETTERS}]+$" if end else None
        self.edge = np.zeros(max(vocab.values()) + 1, bool)
        if self.joined:
            self.edge[[n for t, n in vocab.items() if (t.startswith(spaced[0][0]) if self.leads else t.endswith(end))]] = True
        self.forget()

    @staticmethod
    def shared(path: str) -> PieceTokenizer:
        """One for all tasks that a Python worker runs in turn.  A task may
        :meth:`forget` at its end where memory is short: an executor deals its tasks to
        more workers than run at once, and each keeps its words."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        return held(path, lambda: PieceTokenizer(path))

    def forget(self) -> None:
        """Start anew with known values, the ids of each (32 bits an id), and which were met again."""
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.again = np.zeros(0, bool)
        pa.default_memory_pool().release_unused()

    def _forget_rare(self) -> None:
        """Keep only values met again since the last time; most others never come back."""
        kept = pa.array(self.again)
        self.known, self.ids = self.known.filter(kept), self.ids.filter(kept)
        self.again = np.zeros(len(self.known), bool)

    def _encode(self, texts: list[str], step: int = 10_000) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), step):
            for e in self.tokenizer.encode_batch_fast(texts[at:at + step], add_special_tokens=False):
                yield np.array(e.ids, np.uint32)

    def _encode_each(self, values: pa.Array) -> pa.Array:
        return pa.array([ids.tobytes() for ids in self._encode(values.to_pylist())], pa.large_binary())

    def _encode_joined(self, values: pa.Array) -> pa.Array:
        words = values.to_pylist()
        ids = np.concatenate(list(self._encode(["".join(words[at:at + 1000]) for at in range(0, len(words), 1000)], 20)))
        edges = np.flatnonzero(self.edge[ids])
        ends = np.append(edges, len(ids)) if self.leads else np.append(0, edges + 1)
        if len(ends) != len(words) + 1:  # a special token took a word's space
            return self._encode_each(values)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])

    def _look_up(self, values: pa.Array) -> pa.Array:
        """The ids of each value, after encoding those that are new."""
        at = pc.index_in(values, value_set=self.known).fill_null(-1).to_numpy().copy()
        self.again[at[at >= 0]] = True
        new = np.flatnonzero(at < 0)
        joined = np.zeros(len(new), bool)
        if self.joined:
            joined = pc.match_substring_regex(values.take(pa.array(new)), self.joined).to_numpy(zero_copy_only=False)
        for rows, encode in ((new[joined], self._encode_joined), (new[~joined], self._encode_each)):
            if len(rows):
                coded = values.take(pa.array(rows)).dictionary_encode()
                at[rows] = len(self.known) + coded.indices.to_numpy()
                self.known = pa.concat_arrays([self.known, coded.dictionary])
                self.ids = pa.concat_arrays([self.ids, encode(coded.dictionary)])
                self.again = np.append(self.again, np.zeros(len(coded.dictionary), bool))
        return self.ids.take(pa.array(at))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (no nulls) in turn, and how many each text has."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.known) > CACHED:
            self._forget_rare()
        starts, codes, values = cut_pieces(texts.cast(pa.large_string()))
        first = starts[:-1]

        # Every piece is a word and the marks after it; a text's first word has no space before it.
        words = pc.utf8_rtrim(values, characters=_MARKS)
        plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        words = pc.if_else(plain, words, values)
        marks = pc.if_else(plain, pc.utf8_ltrim(values, characters=_LETTERS), pa.scalar("", values.type))
        initial = pa.array(codes[first])
        found = self._look_up(pa.concat_arrays([_joined(pa.scalar(" ", words.type), words), words.take(initial), marks, marks.take(initial)]))
        count = len(values) + len(first)
        pieces = _joined(found[:count], found[count:])
        placed = codes.copy()
        placed[first] = np.arange(len(values), count)
        _, ends, data = pieces.take(pa.array(placed)).buffers()
        ids = np.frombuffer(data, np.uint32)
        sizes = np.diff(np.frombuffer(ends, np.int64)[starts]) // 4

        odd = np.logical_or.reduce([pc.match_substring(values, t).to_numpy(zero_copy_only=False) for t in self.special]
                                   + [np.zeros(len(values), bool)])[codes]
        closed = pc.match_substring_regex(values, f"(^|[{_WHITE}])$").to_numpy(zero_copy_only=False)
        opened = pc.match_substring_regex(values, f"^($|[{_WHITE}])").to_numpy(zero_copy_only=False)
        loose = closed[codes[:-1]] & opened[codes[1:]]
        loose[first[1:] - 1] = False
        odd[:-1] |= loose
        whole = np.flatnonzero(np.logical_or.reduceat(odd, first))
        if len(whole):
            parts, at, ends = [], 0, np.cumsum(sizes)
            for i, row in zip(whole, self._encode([texts[int(i)].as_py() for i in whole])):
                parts += [ids[at:ends[i] - sizes[i]], np.array(row, np.uint32)]
                at = ends[i]
                sizes[i] = len(row)
            ids = np.concatenate([*parts, ids[at:]])
        return ids, sizes
