"""Find personal data: patterns, then what a whole document's tokens agree on.

Patterns find e-mail and IP addresses, card and phone numbers.  What they miss
often stands elsewhere in the same text: a number without its country code, an
account name without its domain, two card numbers run together.

A skip-chain conditional random field labels those.  Its nodes are the tokens
that hold a digit or an ``@`` (no other token can get a label).  Neighbours share
a potential, and so do tokens that repeat or resemble an earlier one, however far
apart; loopy message passing settles on labels that fit all of them.  Tokens that a
pattern found are fixed, so patterns' findings always stay.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
MOST_DIGITS = {"card": 19, "phone": 15}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its start, and never given back in part.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]\S*")
_RUNS = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern's findings, kinds by number."""
    found, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, sign) if start < sign else None
        if m:
            found.append((start, 0, m.end()))
            at = m.end()
        else:  # a later sign can't begin before this one
            at = sign + 1
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and _is_card(_NOT_DIGIT.sub("", m[0]))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


class Token(NamedTuple):
    start: int
    end: int
    text: str


def marked_tokens(text: str) -> list[Token]:
    """The tokens between white space that hold a digit or an ``@``, without
    punctuation around them."""
    out, at = [], 0
    while m := _MARKED.search(text, at):
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        token = text[start:m.end()]
        core = token.rstrip(".,;:!?\"'<>[]{}#$&*=|/\\")
        start += len(core) - len(core := core.lstrip(".,;:!?\"'<>[]{}#$&*=|/\\"))
        at = m.end()
        if core:
            out.append(Token(start, start + len(core), core))
    return out


def shape(token: str) -> str:
    """What a token looks like: runs of digits by length, letters and marks, and
    whether a number of a card's length or an address's form is a valid one."""
    if len(token) > 200:
        return "long"
    digits = _NOT_DIGIT.sub("", token)
    if 14 <= len(digits) <= 19 and not token.strip("0123456789-"):
        return f"number{len(digits)}{'+' if passes_luhn(digits) else '-'}"
    if _IP.fullmatch(token):
        return "dotted+" if _is_ip(token) else "dotted-"
    runs = [f"{min(len(r), 20)}" if r[0] in "0123456789" else "a" if r[0].isalpha() else r[0] for r in _RUNS.findall(token)]
    return " ".join(runs[:8])


def similar_keys(token: str) -> set[str]:
    """Tokens with a key in common are similar: equal but for case, numbers with
    the same last seven digits, an account and its address."""
    keys = {token.lower()} if len(token) >= 5 else set()
    digits = _NOT_DIGIT.sub("", token)
    if len(digits) >= 7:
        keys.add(digits[-7:])
    account = token.partition("@")[0].lower()
    return keys | {account} if len(account) >= 5 else keys


class Graph(NamedTuple):
    """Tokens of many documents, and their links."""

    rows: np.ndarray  # the document of each token
    tokens: list[Token]
    labels: np.ndarray  # from patterns, else NONE
    chain: np.ndarray  # pairs of neighbours
    skips: np.ndarray  # pairs of similar ones


def token_graph(texts: list[str], patterns: list[list[tuple[int, int, int]]]) -> Graph:
    """The graph of all texts.  A token is linked with the last similar one before
    it, so links grow with the tokens."""
    rows, tokens, labels, chain, skips = [], [], [], [], []
    for row, (text, found) in enumerate(zip(texts, patterns)):
        last: dict[str, int] = {}
        at, first = 0, len(tokens)
        ends = sorted(found, key=lambda f: f[2])
        for token in marked_tokens(text):
            n = len(tokens)
            while at < len(ends) and ends[at][2] <= token.start:
                at += 1
            inside = at < len(ends) and ends[at][0] < token.end
            if n > first and not text[tokens[-1].end:token.start].strip(".,;:!?\"'<>[]{}#$&*=|/\\ \t\r\n"):
                chain.append((n - 1, n))
            keys = similar_keys(token.text)
            skips += {(last[k], n) for k in keys if k in last}
            last.update(dict.fromkeys(keys, n))
            rows.append(row)
            tokens.append(token)
            labels.append(ends[at][1] if inside else NONE)
    pairs = lambda p: np.array(sorted(p), np.int64).reshape(-1, 2)
    return Graph(np.array(rows, np.int64), tokens, np.array(labels, np.int64), pairs(chain), pairs(skips))


class LabelModel:
    """Potentials of the field, as logarithms, from counts of labelled tokens."""

    def __init__(self, shapes: dict[str, np.ndarray], chain: np.ndarray, skips: np.ndarray):
        size = NONE + 1
        total = sum(shapes.values(), np.zeros(size)) + np.array([*[0.1] * NONE, 1.0])
        self.prior = total / total.sum()
        self.shapes = {s: np.log((n + self.prior) / (n.sum() + 1)) for s, n in shapes.items()}
        self.unseen = np.log(self.prior)
        self.chain, self.skips = self._agreement(chain), self._agreement(skips)

    @staticmethod
    def _agreement(counts: np.ndarray) -> np.ndarray:
        """How much likelier two linked labels are together than apart.  A few
        counts of equal labels stand for what small samples lack."""
        both = counts + counts.T + np.eye(NONE + 1) + 0.05
        both = both / both.sum()
        return np.log(both) - np.log(both.sum(axis=0)) - np.log(both.sum(axis=1))[:, None]

    def infer(self, graph: Graph, rounds: int = 12) -> np.ndarray:
        """Each token's likeliest label.  The number of rounds is fixed, so a
        document's labels don't depend on those beside it."""
        size = NONE + 1
        known = graph.labels != NONE
        node = np.array([self.shapes.get(shape(t.text), self.unseen) for t in graph.tokens]).reshape(-1, size)
        node[known] = np.where(np.arange(size) == graph.labels[known, None], 0.0, -50.0)
        links = np.concatenate([graph.chain, graph.skips])
        if not len(links):
            return node.argmax(axis=1)
        potential = np.concatenate([np.broadcast_to(p, (len(e), size, size)) for p, e in ((self.chain, graph.chain), (self.skips, graph.skips))])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        potential = np.concatenate([potential, potential])
        back = np.roll(np.arange(len(source)), len(links))  # each message's opposite
        message = np.zeros((len(source), size))
        gather = lambda: np.stack([np.bincount(target, message[:, k], len(node)) for k in range(size)], axis=1)
        for _ in range(rounds):
            cavity = (node + gather())[source] - message[back]
            joint = cavity[:, :, None] + potential
            top = joint.max(axis=1)
            new = top + np.log(np.exp(joint - top[:, None]).sum(axis=1))
            message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
        return (node + gather()).argmax(axis=1)


def _patterns(texts: list[str]) -> list[list[tuple[int, int, int]]]:
    return [find_patterns(t) for t in texts]


def fit_labels(docs: DataFrame, most_documents: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> LabelModel:
    """Fit on about ``most_documents`` documents, chosen by a hash of their ids,
    with the patterns' findings as labels.  Tokens similar to a finding, but not
    found themselves, may be what patterns miss, so they count neither way.  The
    counts that reach the Spark driver are at most one per token form."""
    share = min(1.0, most_documents / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000).select(F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            texts = batch["text"].drop_null().to_pylist()
            graph = token_graph(texts, _patterns(texts))
            sure = np.ones(len(graph.tokens), bool)
            missed = graph.skips[(graph.labels[graph.skips] == NONE).sum(axis=1) == 1]
            sure[missed[graph.labels[missed] == NONE]] = False
            seen.update(("shape", shape(t.text), int(n)) for t, n, s in zip(graph.tokens, graph.labels, sure) if s)
            for name, links in (("chain", graph.chain), ("skip", graph.skips)):
                seen.update((name, str(a), int(b)) for a, b in graph.labels[links[sure[links].all(axis=1)]].tolist())
        columns = list(zip(*[(*key, n) for key, n in seen.items()])) or [[]] * 4
        yield pa.RecordBatch.from_pydict({name: pa.array(c, kind) for (name, kind), c in zip(
            (("part", pa.string()), ("a", pa.string()), ("b", pa.int64()), ("n", pa.int64())), columns)})

    shapes: dict[str, np.ndarray] = {}
    links = {"chain": np.zeros((NONE + 1, NONE + 1)), "skip": np.zeros((NONE + 1, NONE + 1))}
    for part, a, b, n in drawn.mapInArrow(count, "part string, a string, b long, n long").groupBy("part", "a", "b").agg(F.sum("n")).collect():
        if part == "shape":
            shapes.setdefault(a, np.zeros(NONE + 1))[b] = n
        else:
            links[part][int(a), b] = n
    return LabelModel(shapes, links["chain"], links["skip"])


def added_spans(texts: list[str], graph: Graph, labels: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """What the field finds beyond the patterns, per text.  Neighbouring parts of
    one number are one finding, as long as it isn't longer than such numbers are."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for n in np.flatnonzero((labels != NONE) & (graph.labels == NONE)).tolist():
        token, kind, spans = graph.tokens[n], int(labels[n]), out[graph.rows[n]]
        text = texts[graph.rows[n]]
        most = MOST_DIGITS.get(KINDS[kind], 0)
        if spans and spans[-1][1] == kind and n and graph.tokens[n - 1].end == spans[-1][2] and text[spans[-1][2]:token.start].isspace():
            if len(_NOT_DIGIT.sub("", text[spans[-1][0]:token.end])) <= most:
                spans[-1] = (spans[-1][0], kind, token.end)
                continue
        spans.append((token.start, kind, token.end))
    return out


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame, model: LabelModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the patterns' findings per kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``n_added`` by the field, ``base_sha256``
    (digest of the patterns' findings) and ``spans`` (all findings as
    ``kind:start:end`` in code points, comma joined).

    Empty and null texts have no findings.  Rows are read one by one, so repeated
    ids stay repeated.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            base = _patterns(texts)
            graph = token_graph(texts, base)
            added = added_spans(texts, graph, shared.value.infer(graph))
            counts = {f"n_{k}": pa.array([sum(f[1] == n for f in found) for found in base], pa.int64()) for n, k in enumerate(KINDS)}
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], **counts, "n_added": pa.array(map(len, added), pa.int64()),
                "base_sha256": pa.array([hashlib.sha256(_joined(found).encode()).hexdigest() for found in base], pa.string()),
                "spans": pa.array([_joined(sorted(a + b)) for a, b in zip(base, added)], pa.string())})

    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(find, f"id {kind}, n_email long, n_ip long, n_card long, n_phone long, n_added long, base_sha256 string, spans string")
            .withColumnRenamed("id", id_col))
