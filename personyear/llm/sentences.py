"""Remove passages that repeat across or within documents.

A span is a run of consecutive sentences: for each sentence, the shortest run
that starts with it and the shortest that ends with it, of those with at least
``min_words`` words.  So every sentence of a repeated passage is in a span that
lies within the passage, whatever stands around it.  Spans are hashed and joined
over the whole corpus; sentences covered by any occurrence of a span but its
first are removed.  The first is that of the smallest document id, then the
earliest.

Scripts written without spaces between words count every character as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personyear.llm.scratch import Scratch

# A sentence ends with . ! or ? before white space, or with its line.
_END = re.compile(r"[.!?]\s+|\n\s*")
# Thai, Lao, Tibetan, Myanmar, Khmer; kana and Han with their extensions.
_SINGLE = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{_SINGLE}]")
_WORD = re.compile(rf"[{_SINGLE}]|[^\s{_SINGLE}]+")
# Their full stops need no white space after them, and closing quotes stay with the
# sentence.  Thai and Lao have none: white space between their letters ends a sentence.
_UNSPACED_END = re.compile(_END.pattern + r"|[。！？｡．།။។]+[」』”’）》】]*\s*|(?<=[\u0e00-\u0eff])\s+(?=[\u0e00-\u0eff])")


def _words(text: str) -> list[str]:
    return text.split() if text.isascii() or not _UNSPACED.search(text) else _WORD.findall(text)


def split_sentences(text: str) -> list[str]:
    """Sentences with the white space after them; joined, they are the text."""
    end = _END if text.isascii() or not _UNSPACED.search(text) else _UNSPACED_END
    ends = [m.end() for m in end.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return [text[a:b] for a, b in zip([0, *ends], ends) if a < b]


def sentence_spans(sentences: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """(first sentence, sentence after the last, 64-bit hash) of every span.
    Case and white space don't matter to the hash."""
    words = [_words(s.lower()) for s in sentences]
    counts = np.cumsum([0, *map(len, words)])
    ends = np.searchsorted(counts, counts[:-1] + min_words).tolist()
    starts = (np.searchsorted(counts, counts[1:] - min_words, side="right") - 1).tolist()
    runs = {(i, e) for i, e in enumerate(ends) if e <= len(words) and words[i]}
    runs.update((i, e) for e, i in enumerate(starts, 1) if i >= 0 and words[e - 1])
    joined = [" ".join(w) for w in words]
    return [(i, e, xxhash.xxh3_64_intdigest(" ".join(filter(None, joined[i:e]))) - 2**63) for i, e in sorted(runs)]


def remove_repeated_spans(docs: DataFrame, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_sentences``, ``n_removed``, ``removed``
    (sentence numbers, from 0) and ``text`` without the removed sentences.

    Null texts stay null and have no sentences; a text shorter than
    ``min_words`` has no span and is never changed.  Documents with repeated
    ids are treated as one by their id: a sentence number removed in one is
    removed in all, so ids should be unique.
    """
    scratch = Scratch(docs.sparkSession, "sentences")
    base = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = base.schema["id"].dataType.simpleString()

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids, rows = [], []
                for doc, text in zip(batch["id"].iloc[at:at + 500], batch["text"].iloc[at:at + 500]):
                    found = sentence_spans(split_sentences(text), min_words)
                    ids += [doc] * len(found)
                    rows += found
                if rows:
                    first, end, span = zip(*rows)
                    yield pd.DataFrame({"span": span, "id": ids, "first": first, "end": end})

    every = scratch.write(base.where("id is not null and text is not null")
                          .mapInPandas(spans, f"span long, id {kind}, first int, end int"), "spans")
    # Counting first keeps a span that a third of the corpus shares out of any one task.
    # Written, so that the join can split such a span.
    repeated = scratch.write(every.groupBy("span").agg(F.min(F.struct("id", "first")).alias("kept"), F.count("*").alias("n"))
                             .where("n > 1").select("span", "kept"), "repeated")
    later = (every.join(repeated, "span")
             .where("struct(id, first) <> kept").groupBy("id")
             .agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cover in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                parts = [] if text is None else split_sentences(text)
                gone = np.zeros(len(parts), bool)
                for s in cover or ():
                    gone[s["first"]:s["end"]] = True
                if gone.any():
                    text = "".join(p for p, g in zip(parts, gone) if not g)
                rows.append((len(parts), int(gone.sum()), np.flatnonzero(gone).tolist(), text))
            columns = zip(*rows) if rows else [()] * 4
            kinds = {"n_sentences": pa.int32(), "n_removed": pa.int32(), "removed": pa.list_(pa.int32()), "text": pa.string()}
            yield pa.RecordBatch.from_pydict({id_col: batch["id"], **{c: pa.array(v, t) for (c, t), v in zip(kinds.items(), columns)}})

    return base.join(later, "id", "left").mapInArrow(
        cut, f"`{id_col}` {kind}, n_sentences int, n_removed int, removed array<int>, text string")
