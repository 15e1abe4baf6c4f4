"""Plain lower-case terms: runs of letters, digits and non-ASCII characters.

Only A-Z are lower-cased, and every other ASCII character ends a term.  Both are
single bytes in UTF-8, so a whole batch is rewritten in one pass over its bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class Terms(NamedTuple):
    lengths: np.ndarray  # terms of each text
    codes: np.ndarray  # of all terms in turn, into values
    values: pa.Array  # distinct terms


def cut_terms(texts: pa.Array) -> Terms:
    """The terms of ``texts``; null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return Terms(np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]].tobytes().translate(_TERM_BYTES)
    clean = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)])
    lists = pc.split_pattern(clean, pattern=" ")
    coded = lists.flatten().dictionary_encode()
    codes, values = coded.indices.to_numpy(), coded.dictionary
    row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    gap = pc.index(values, pa.scalar("", values.type)).as_py()
    if gap >= 0:  # what lies between two neighbouring delimiters
        some = codes != gap
        row, codes = row[some], codes[some]
        codes = codes - (codes > gap)
        values = pa.concat_arrays([values[:gap], values[gap + 1:]])
    return Terms(np.bincount(row, minlength=len(texts)), codes, values)
