"""URL rules, extended to the other addresses of the same page.

Redirects and canonical links make addresses aliases of each other. An address without
a rule of its own is blocked if an alias is blocked by rule and none is allowed by rule.
"""

from __future__ import annotations

import re
import string
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.store import Scratch

BLOCK, ALLOW = "block", "allow"
_ABSOLUTE = re.compile(r"[a-zA-Z][a-zA-Z0-9+.-]*://")


def _rest(url: Column) -> Column:
    place = F.instr(url, "://")
    return F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """What tells pages apart: host, path and query string, without scheme and fragment."""
    return F.concat(host(url), path(url), F.regexp_extract(_rest(url), r"^[^?#]*(\?[^#]*)", 1))


def _resolve(source: str, base: str, target: str) -> str | None:
    """The full address of a link; None if it has none."""
    if _ABSOLUTE.match(target):
        return target
    try:
        return urljoin(urljoin(source, base), target)
    except ValueError:
        return None


def _resolved(source: pd.Series, base: pd.Series, target: pd.Series) -> pd.Series:
    return pd.Series([_resolve(*row) for row in zip(source, base, target)], dtype=object)


def page_links(pages: DataFrame) -> DataFrame:
    """``source, target`` of the canonical links and immediate redirects in the markup of ``pages (url, html)``.

    Relative targets are resolved against the page's ``base`` element or its own address.
    """
    tag = lambda name, mark: F.regexp_extract("html", rf"(?is)<{name}\b(?=[^>]*{mark})[^>]*>", 0)
    canonical = F.regexp_extract(tag("link", r"\brel\s*=\s*[\"']?canonical\b"), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    redirect = F.regexp_extract(tag("meta", r"\bhttp-equiv\s*=\s*[\"']?refresh\b"), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    base = F.regexp_extract(tag("base", r"\bhref\b"), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    links = pages.select(F.col("url").alias("source"), base.alias("base"), F.explode(F.array(canonical, redirect)).alias("target"))
    links = links.where("target <> '' and source like '%://%'")
    return links.select("source", F.pandas_udf(_resolved, "string")("source", "base", "target").alias("target")).where("target like '%://%'")


def judge_urls(pages: DataFrame, rules: dict[str, str], links: DataFrame, scratch: Scratch) -> DataFrame:
    """Judge ``pages (page_id, url)`` by ``rules`` such as ``{"example.org/private/": "block"}``.

    A rule fits its host and all subdomains where the path starts with the rule's path;
    the longest fitting rule decides. ``links (source, target)`` are pairs of addresses of
    the same page. Addresses are equal if host, path and query string are. Returns ``page_id, host,
    path, rule, verdict``; ``rule`` is null where none fits, and the verdict then comes
    from the aliases, or is ``allow``. A null address or one without ``://`` has an empty
    host and path and no aliases.
    """
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + start)
        rule = F.when(fits, text).otherwise(rule)
    blocked = [r for r, v in rules.items() if v == BLOCK]
    url = F.col("url")
    known = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("node")).withColumn("rule", rule)
    edges = scratch.save(links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")).where("a <> b").distinct())
    groups = connected_components(edges, scratch)
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    members = groups.withColumn("host", F.regexp_extract("node", "^[^/?]*", 0)).withColumn("path", F.regexp_extract("node", "^[^/?]*([^?]*)", 1)).withColumn("rule", rule)
    judged = members.groupBy("component").agg(
        F.max(F.col("rule").isin(blocked)).alias("any_blocked"), F.max(~F.col("rule").isin(blocked)).alias("any_allowed"))
    aliases = groups.join(judged.where("any_blocked and not coalesce(any_allowed, false)"), "component").select("node", F.lit(BLOCK).alias("inherited"))
    known = known.join(aliases, "node", "left")
    own = F.when(F.col("rule").isin(blocked), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    return known.select("page_id", "host", "path", "rule", F.coalesce(own, "inherited", F.lit(ALLOW)).alias("verdict"))
