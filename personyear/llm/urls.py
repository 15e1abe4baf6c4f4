"""Judge page addresses by host rules, and extend blocks to their aliases.

A blocked page is often reachable under other addresses: it redirects, or
names another one as canonical.  Addresses joined by such links are one
connected component.  A page with a rule of its own keeps that rule's verdict;
any other page is blocked if an address of its component is blocked and none is
explicitly allowed.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personyear.llm.components import connected_components

# Tags that name another address of the page, and where in them it stands.
_LINKS = (
    (r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>""", r"""(?i)\bhref=["']?([^\s"'<>]+)"""),
    (r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>""", r"""(?i)\burl=["']?([^\s"'<>]+)"""),
    (r"""(?i)<meta\b[^>]*\bproperty=["']?og:url\b[^>]*>""", r"""(?i)\bcontent=["']?([^\s"'<>]+)"""),
)
_BASE = r"""(?i)<base\b[^>]*\bhref=["']?([^\s"'<>]+)"""
_ABSOLUTE = re.compile(r"[a-z][a-z0-9+.-]*://", re.IGNORECASE)


class HostRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased;
    empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What identifies a page whatever the link's form: host, path without a
    trailing slash, and the query without tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "/$", ""), F.when(kept != "", F.concat(F.lit("?"), kept))
                    .otherwise(F.lit("")))


def resolve_link(page: str, base: str, target: str) -> str | None:
    """The full address of a link on ``page``, whose HTML may set a ``base``;
    None if it leads to no address, as ``mailto:`` does."""
    if _ABSOLUTE.match(target):
        return target
    try:
        full = urljoin(urljoin(page, base), target)
    except ValueError:  # a malformed host
        return None
    return full if _ABSOLUTE.match(full) else None


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(from_url, to_url) for the canonical, refresh and og:url links in a
    page's HTML, relative ones in full; null addresses and pages give none."""
    @F.pandas_udf("string")
    def resolve(page: pd.Series, base: pd.Series, target: pd.Series) -> pd.Series:
        return pd.Series(list(map(resolve_link, page, base, target)), dtype=object)

    def targets(tag: str, target: str) -> Column:
        return F.transform(F.regexp_extract_all(F.col(html_col), F.lit(tag), F.lit(0)), lambda t: F.regexp_extract(t, target, 1))

    plain = lambda c: F.regexp_replace(c, "&amp;", "&")
    return (pages.where(F.col(url_col).isNotNull() & F.col(html_col).isNotNull())
            .select(F.col(url_col).alias("from_url"), F.regexp_extract(html_col, _BASE, 1).alias("base"),
                    F.explode(F.concat(*[targets(*x) for x in _LINKS])).alias("target"))
            .where("target <> ''")
            .select("from_url", resolve("from_url", plain("base"), plain("target")).alias("to_url"))
            .where("to_url is not null"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[HostRule], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (host and path of the
    longest rule that fits, else null) and ``verdict``.

    ``links`` has (from_url, to_url), as :func:`page_links` gives them or from a
    crawler's redirect log.  An address at either end of a link that isn't
    among the pages still counts with its own rule.  ``rules`` is a curated list (up to a
    few hundred); of equally long rules an allowing one wins.  Null addresses
    and those without ``://`` have no host, fit no rule and get ``default``.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.text), r.verdict != "allow", r.text))

    def first_fit(value) -> Column:
        out = F.lit(None).cast("string")
        for r in reversed(ranked):
            fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
            out = F.when(fits, F.lit(value(r))).otherwise(out)
        return out

    def judged(df: DataFrame) -> DataFrame:
        return (df.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
                .withColumn("own", first_fit(lambda r: r.verdict)))

    edges = links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")).where("a <> '' and b <> ''")
    groups = connected_components(edges)
    known = pages.select(F.col(url_col).alias("url")).unionByName(links.select(F.explode(F.array("from_url", "to_url")).alias("url")))
    decided = (judged(known).where(F.col("own").isNotNull()).select(address(F.col("url")).alias("node"), "own").distinct()
               .join(groups, "node").groupBy("component").agg(F.min("own").alias("group_verdict")))  # allow < block
    mine = judged(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    linked = groups.join(decided, "component").select("node", "group_verdict")
    return (mine.withColumn("rule", first_fit(lambda r: r.text)).withColumn("node", address(F.col("url")))
            .join(linked, "node", "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce("own", "group_verdict", F.lit(default)).alias("verdict")))
