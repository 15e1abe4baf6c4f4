"""Word n-gram sets of whole texts as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20  # bytes hashed at once
_U = np.uint64
_BASE, _STEP = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = mix(np.arange(1, 257, dtype=_U))[_FOLD]
_POWERS = np.concatenate([[_U(1)], np.cumprod(np.full(CHUNK, _BASE))])
_INVERSES = np.concatenate([[_U(1)], np.cumprod(np.full(CHUNK, _BASE_INVERSE))])


def _word_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in ``data``; a word also ends at a break."""
    word = ~_IS_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    begins[breaks], ends[breaks - 1] = word[breaks], word[breaks - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _POWERS, _INVERSES
    if len(data) > CHUNK:  # one word longer than a chunk
        powers = np.concatenate([[_U(1)], np.cumprod(np.full(len(data), _BASE))])
        inverses = np.concatenate([[_U(1)], np.cumprod(np.full(len(data), _BASE_INVERSE))])
    total = np.concatenate([[_U(0)], np.cumsum(_BYTES[data] * powers[:len(data)])])
    return mix((total[end] - total[begin]) * inverses[begin]), begin


def _chunks(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about CHUNK that end with a text, or in white space."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = at + CHUNK
        if stop >= end:
            stop = end
        elif (last := int(offsets[np.searchsorted(offsets, stop, "right") - 1])) > at:
            stop = last
        else:
            spaces = np.flatnonzero(_IS_SPACE[data[at:stop]])
            if len(spaces):
                stop = at + int(spaces[-1]) + 1
            else:
                text_end = int(offsets[np.searchsorted(offsets, at, "right")])
                spaces = np.flatnonzero(_IS_SPACE[data[stop:text_end]])
                stop = stop + int(spaces[0]) + 1 if len(spaces) else text_end
        yield at, stop
        at = stop


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For every text (no nulls), its distinct ``size``-word runs as sorted
    hashes.  A-Z are lower-cased and words end at ASCII white space.  A text of
    fewer words is one run; one without words has none."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    found = [_word_hashes(data[a:b], offsets - a) + (a,) for a, b in _chunks(offsets, data)] if len(texts) else []
    words = np.concatenate([np.zeros(0, _U), *(f[0] for f in found)])
    places = np.concatenate([np.zeros(0, np.int64), *(f[1] + f[2] for f in found)])
    runs = np.zeros(max(0, len(words) - size + 1), _U)
    for k in range(size):
        runs = runs * _STEP + words[k:k + len(runs)]
    runs = mix(runs)
    cuts = np.searchsorted(places, offsets)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            short = np.array([b - a], _U)
            for w in words[a:b]:
                short = mix(short * _STEP + w)
            yield short
        else:
            yield np.zeros(0, _U)
