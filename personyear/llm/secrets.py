"""Find credentials in text: patterns first, then structural confirmation.

Pattern kinds (``assign``, ``access``, ``hex``) are reported wherever they
match.  Long base64 and hex runs are only candidates: they are decoded and
reported when the bytes have the structure of a key or a signed token:

* ``der``: an ASN.1 sequence whose nested lengths fill it exactly and which
  holds a key version or an algorithm identifier (PKCS#1, PKCS#8, SEC1, SPKI);
* ``openssh``: an OpenSSH private key, its length-prefixed fields in place;
* ``jwt``: three base64url parts whose first one decodes to a JSON header
  that names an algorithm.

Base64 may be wrapped into lines, indented, or have its line breaks written out
as in JSON.  A key ends where its own lengths say, whatever text follows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "der", "openssh", "jwt")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_JWT = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# The first line of what may be a key: a sequence's first bytes, or OpenSSH's mark.
# The letter of a written-out line break before it isn't part of it.
_BASE64 = re.compile(r"(?=M[A-I]|b3BlbnNz)(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))[A-Za-z0-9+/]{40,}")
# Line breaks, real or written out, with the indentation of the next line.
_BREAK = r"(?:[ \t]|\\+t)*(?:(?:\\+r|\r)?(?:\\+n|\n)(?:[ \t]|\\+t)*)+"
_LINE = re.compile(rf"([A-Za-z0-9+/]+)(?:{_BREAK})?")
_PADDING = re.compile(rf"(?:(?:{_BREAK})?=){{1,2}}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{60,}")

_OPENSSH = b"openssh-key-v1\0"


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one ASN.1 sequence laid out like a key."""
    outer = _der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tag, content = inner[0]
    if tag == 0x30:  # algorithm identifier, then the public key's bits
        named = _der_items(content)
        return bool(named) and named[0][0] == 0x06 and inner[1][0] == 0x03
    # A small version number, then an algorithm, a modulus or the key octets.
    return tag == 0x02 and len(content) == 1 and inner[1][0] in (0x30, 0x02, 0x04)


def is_openssh_key(data: bytes) -> bool:
    """Whether ``data`` starts as an OpenSSH private key does: cipher, key
    derivation and its options as length-prefixed fields, then a key count."""
    return _openssh_size(data) is not None


def _openssh_size(data: bytes) -> int | None:
    """The bytes of the OpenSSH private key that ``data`` starts with, at most
    all of ``data`` if it is cut off; None if it is no such key."""
    if not data.startswith(_OPENSSH):
        return None
    at = len(_OPENSSH)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        if at + 4 > len(data):
            return None
    keys = int.from_bytes(data[at:at + 4], "big")
    if not 1 <= keys <= 16:
        return None
    at += 4
    for _ in range(keys + 1):  # the public keys, then the private part
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return min(at, len(data))


def _unwrapped(text: str, start: int, size: int) -> tuple[bytes, int]:
    """The first ``size`` bytes of the base64 lines from ``start``, or as many
    as there are, and where they end in ``text``."""
    left, parts, at, end = -(-4 * size // 3), [], start, start
    while left and (line := _LINE.match(text, at)):
        parts.append(line[1][:left])
        left -= len(parts[-1])
        at, end = line.end(), line.start() + len(parts[-1])
    clean = "".join(parts)
    if len(clean) % 4 == 1:  # cut off within a byte
        clean = clean[:-1]
    if len(clean) % 4 and (padding := _PADDING.match(text, end)):
        end = padding.end()
    return base64.b64decode(clean + "=" * (-len(clean) % 4))[:size], end


def _base64_key(text: str, start: int) -> tuple[str, int] | None:
    """The kind and the end of the key whose base64 starts at ``start``."""
    if text[start] == "b":
        size = _openssh_size(_unwrapped(text, start, len(text))[0])
        return ("openssh", _unwrapped(text, start, size)[1]) if size else None
    head = _unwrapped(text, start, 6)[0]
    long = head[1] & 0x7F if head[1] >= 0x80 else 0
    size = 2 + long + (int.from_bytes(head[2:2 + long], "big") if long else head[1])
    if long > 4 or not 30 <= size <= len(text):
        return None
    data, end = _unwrapped(text, start, size)
    return ("der", end) if len(data) == size and is_der_key(data) else None


def _is_token_header(part: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, in code points, end exclusive,
    by start and then in the order of :data:`KINDS`.  Null text has none."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    at = 0
    while m := _BASE64.search(text, at):
        key, at = _base64_key(text, m.start()), m.end()
        if key:
            found.append((key[0], m.start(), key[1]))
            at = key[1]
    for m in _HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            found.append(("der", *m.span()))
    if "eyJ" in text:
        found += [("jwt", *m.span()) for m in _JWT.finditer(text) if _is_token_header(m[1])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str | None:
    """``text`` with every span replaced by ``mark``, overlapping ones by one."""
    if not text or not spans:
        return text
    parts, at, until = [], 0, -1
    for _, start, end in spans:
        if start >= until:
            parts += [text[max(at, until):start], mark]
        until = at = max(until, end)
    return "".join(parts) + text[until:]


def _joined(spans) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, findings per pattern kind (``n_assign``,
    ``n_access``, ``n_hex``), ``n_confirmed`` structural ones, ``base_sha256``
    (digest of the pattern findings) and ``spans`` (``kind:start:end``, comma
    joined).  Empty and null texts have no findings; rows are scanned one by
    one, so repeated ids stay repeated.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    columns = {"n_assign": pa.int64(), "n_access": pa.int64(), "n_hex": pa.int64(), "n_confirmed": pa.int64(),
               "base_sha256": pa.string(), "spans": pa.string()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                found = find_secrets(text)
                base = [x for x in found if x[0] in PATTERN_KINDS]
                counts = [sum(x[0] == k for x in base) for k in PATTERN_KINDS]
                rows.append((*counts, len(found) - len(base), hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(found)))
            values = zip(*rows) if rows else [()] * len(columns)
            yield pa.RecordBatch.from_pydict({id_col: batch["id"], **{c: pa.array(v, t) for (c, t), v in zip(columns.items(), values)}})

    return slim.mapInArrow(scan, f"`{id_col}` {kind}, n_assign long, n_access long, n_hex long, n_confirmed long, "
                                 "base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every finding in ``text_col`` replaced by ``[SECRET]``;
    other columns, and texts without findings, are unchanged."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, find_secrets(t)), na_action="ignore")

    return docs.withColumn(text_col, clean(F.col(text_col)))
