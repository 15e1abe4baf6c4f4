"""Text rules on category and free-text columns."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The one incident category the domestic violence indicator counts, matched
# exactly (case, spaces, dashes and Unicode variants do not match).
DV_CATEGORY = "Domestic Violence-No Offence"

# Narrative phrase: 'children' then 'present' as whole words, any case,
# separated by any run of Unicode white space.
CHILDREN_PRESENT_PATTERN = r"(?iU)(?<![\p{L}\p{N}_])children[\s\p{Z}]+present(?![\p{L}\p{N}_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _make_label_rule():
    # Built in a closure so that, used inside a UDF, the function travels
    # to Python workers by value and needs only the standard library there.
    import re
    import unicodedata

    def rule(value):
        if value is None:
            return None
        v = unicodedata.normalize("NFKC", value)
        v = "".join("-" if unicodedata.category(ch) == "Pd" else ch for ch in v)
        return re.sub(r"\s+", " ", v).strip().lower()

    return rule


normalize_label_py = _make_label_rule()
normalize_label_py.__doc__ = """Canonical form of a category spelling: Unicode NFKC, every dash
(class Pd) as '-', each white-space run as one space, trimmed, lower case.
Two spellings with equal forms mean the same category."""


def _label_normalizer():
    rule = normalize_label_py

    @F.pandas_udf(T.StringType())
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(rule)

    # Otherwise a filter on it would move below the aggregate, to every row.
    return normalize.asNondeterministic()


def normalize_label(c: Column | str) -> Column:
    """Arrow-batched :func:`normalize_label_py`.  Spark has no Unicode
    normalization built in; apply this to distinct values (after a
    ``groupBy``), never to every row."""
    return _label_normalizer()(_col(c))


def mentions_children_present(c: Column | str) -> Column:
    """True when the narrative says children were present; false for null."""
    return F.coalesce(_col(c).rlike(CHILDREN_PRESENT_PATTERN), F.lit(False))
