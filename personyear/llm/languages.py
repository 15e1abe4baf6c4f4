"""Identify the language of texts, whole words first.

A word that the model knows scores each language by its log frequency there.
For an unseen word, the longest character n-grams of it that the model knows
stand in: it backs off from :data:`LONGEST_GRAM` characters to one.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personyear.llm.pieces import cut_pieces, release

LONGEST_GRAM = 4
CACHED = 300_000  # words beyond the model's own that a worker remembers
UNKNOWN = "und"
_MARKS = string.punctuation + string.digits


def letter_words(text: str) -> list[str]:
    """Lower-case runs of letters."""
    if text.isalpha():
        return [text.lower()]
    return "".join(c if c.isalpha() else " " for c in text).lower().split()


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word, its ends marked by spaces."""
    padded = f" {word} " if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams per language, as plain tables."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """From word counts per language."""
        self.languages = sorted(counts)
        self.words = self._table({k: Counter(v) for k, v in counts.items()})
        self.grams = {n: self._table({k: self._gram_counts(v, n) for k, v in counts.items()}) for n in range(1, LONGEST_GRAM + 1)}

    def identifier(self) -> Identifier:
        """One for a task; the model's own words are all it needs to begin with."""
        release()
        return Identifier(self)

    @staticmethod
    def _gram_counts(words: dict[str, int], n: int) -> Counter:
        out: Counter = Counter()
        for word, count in words.items():
            for g in grams(word, n):
                out[g] += 1 + math.log(count)
        return out

    def _table(self, counts: dict[str, Counter]) -> tuple[dict[str, int], np.ndarray]:
        """Row numbers of the keys, and a column of log frequencies per language."""
        keys = {k: n for n, k in enumerate(sorted(set().union(*counts.values())))}
        columns = [[counts[k][w] + 0.5 for w in keys] for k in self.languages]
        return keys, np.log(np.array(columns, np.float32).T / np.sum(columns, axis=1, dtype=np.float32)) if keys else np.zeros((0, 0))

    def word_scores(self, word: str) -> np.ndarray:
        rows, values = self.words
        if word in rows:
            return values[rows[word]]
        for n in range(LONGEST_GRAM, 0, -1):
            rows, values = self.grams[n]
            found = [rows[g] for g in grams(word, n) if g in rows]
            if found:
                return values[found].sum(axis=0) / len(found)
        return np.zeros(len(self.languages), np.float32)


def fit_languages(docs: DataFrame, per_language: int = 4000, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``per_language`` documents of every language, chosen by a
    hash of their ids, with every word that they have.

    Those words and their counts are what reaches the driver.  Rows without a language
    or a text aren't used; without any, the model knows no language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(
        subset=["text", "lang"])
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel({})
    rates = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    drawn = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(rates, F.col("lang")) * 1_000_000)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    counted = drawn.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
    counts: dict[str, dict[str, int]] = {lang: {} for lang in shares}
    for batch in counted.toArrow().to_batches():  # in columns, as there may be a million
        for lang, word, count in zip(*(c.to_pylist() for c in batch.columns)):
            counts[lang][word] = count
    return LanguageModel(counts)


class Identifier:
    """Applies a model to batches of texts, scoring each distinct word once."""

    def __init__(self, model: LanguageModel):
        self.model, self.width = model, len(model.languages)
        self.names = np.array([*model.languages, UNKNOWN])
        self.words, scores = model.words
        self.own = np.column_stack([scores, np.ones(len(scores))]).astype(np.float32) if self.width else np.zeros((0, 1), np.float32)
        self._forget()

    def _forget(self) -> None:
        """Scores, and how many words: the model's own, then others as they come."""
        self.known: dict[str, int] = {}
        self.table = self.own

    def _numbers(self, values: list[str]) -> np.ndarray:
        if len(self.known) > CACHED:
            self._forget()
        rows, numbers = [], np.empty(len(values), np.int64)
        for n, value in enumerate(values):
            number = self.words.get(value)
            if number is None:
                number = self.known.get(value)
            if number is None:
                words = letter_words(value)
                number = self.known[value] = len(self.table) + len(rows)
                rows.append([*(sum(map(self.model.word_scores, words)) if words else [0] * self.width), len(words)])
            numbers[n] = number
        self.table = np.concatenate([self.table, np.array(rows, np.float32).reshape(-1, self.width + 1)])
        return numbers

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language and the score of each text (no nulls)."""
        best, score = np.full(len(texts), self.width), np.zeros(len(texts))
        for at in range(0, len(texts) if self.width else 0, 2000):
            starts, codes, values = cut_pieces(texts.slice(at, 2000))
            words = pc.utf8_lower(pc.utf8_trim(values, characters=_MARKS)).dictionary_encode()
            number = self._numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
            scores = np.add.reduceat(self.table[number[codes]], starts[:-1], axis=0, dtype=np.float64)
            some = np.flatnonzero(scores[:, -1] > 0)
            if len(some):
                likely = scores[some, :-1]
                best[at + some] = likely.argmax(axis=1)
                score[at + some] = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
        return self.names[best], score


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` ids with ``lang_pred`` and ``score``, the language's probability
    from 0 to 1 by word scores alone.

    Null texts and those without a letter are ``und`` with score 0, as is
    everything under a model without languages.  Ties go to the first language
    by name.  Rows are judged one by one, so repeated ids stay repeated.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identify = shared.value.identifier()
        for batch in batches:
            names, score = identify(batch["text"])
            yield pa.RecordBatch.from_pydict({id_col: batch["id"], "lang_pred": pa.array(names.tolist(), pa.string()),
                                              "score": pa.array(score)})

    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double"))


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a score of ``least`` or more; null and
    letterless texts go.

    The score weighs the model's languages against each other only, so a text in
    another language mostly stays if it is more than a few words long.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identify = shared.value.identifier()
        for texts in batches:
            names, score = identify(pc.fill_null(texts, ""))
            yield pa.array((names != UNKNOWN) & (score >= least))

    return docs.where(identified(F.col(text_col)))


def in_fold(key, fold: int = 0, folds: int = 5):
    """Whether a row's key falls in a fold, by the CRC-32 of its text."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
