"""Allow and block rules for URLs, carried over to the aliases of a page.

A page's aliases are found by its canonical link and redirect, and by the address that its URL has without scheme,
fragment, tracking parameters and the like.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .components import connected_components

#: A rule's host and path, and its verdict.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]

TRACKING = r"(?i)^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: str | Column) -> Column:
    """What stands between the first `://` and the path, A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for the URLs that servers answer alike."""
    query = F.array_join(F.filter(F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&"),
                                  lambda part: (part != "") & ~part.rlike(TRACKING)), "&")
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    return F.concat_ws("", host, F.regexp_replace(url_path(url), r"/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)))


@F.arrow_udf(StringType())
def full_url(urls: pa.Array, links: pa.Array) -> pa.Array:
    """Each link read against the URL of its page; null where it is malformed."""
    def joined(url: str, link: str) -> str | None:
        try:
            return urljoin(url, link)
        except ValueError:
            return None

    return pa.array([joined(*pair) for pair in zip(urls.to_pylist(), links.to_pylist())], pa.string())


def alias_edges(pages: DataFrame) -> DataFrame:
    """Edges `a`, `b` between a page's address and those that it names as canonical or redirects to, and their URL, `target`.

    A relative link is read against the page's URL; a URL without `://` has no address and no edges.
    """
    links = F.array(*[F.regexp_extract("html", pattern, 1) for pattern in (CANONICAL, REDIRECT)])
    links = pages.filter(F.instr("url", "://") > 0).select("url", F.explode(links).alias("link"))
    full = links.filter("link <> ''").select("url", full_url("url", "link").alias("target")).filter("instr(target, '://') > 0")
    return full.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"), "target")


def rule_of(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Append to distinct URLs the longest rule that fits, `rule` (host and path), and its `own` verdict, else null.

    Each host is joined by the names above it, so the rules may be a table of any size.
    """
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = urls.select("url", "path", F.explode(above).alias("rule_host"))
    fits = named.join(rules, "rule_host").filter("startswith(path, rule_path)")
    rule = F.concat("rule_host", "rule_path")
    best = fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), F.col("rule_verdict").alias("own"))).alias("best"))
    return urls.join(best, "url", "left").select(*[urls[c] for c in urls.columns], "best.rule", "best.own")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | DataFrame = RULES) -> DataFrame:
    """`page_id`, `host`, `path`, `rule` and `verdict` of each page.

    A page's own rule decides. Without one, a page is blocked when a rule blocks one of its aliases and none allows
    one, else allowed; an alias that a page only links to need not be a page itself. A null URL, or one without `://`, has an empty host and path, no rule and no alias, and is
    allowed. `rules` are host, path and verdict of each rule, as a list or as a DataFrame with the columns `rule_host`,
    `rule_path` and `rule_verdict`.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")
    edges = alias_edges(pages).checkpoint()
    urls = pages.select("url").filter("url IS NOT NULL").union(edges.select("target")).distinct()
    urls = urls.select("url", url_host("url").alias("host"), url_path("url").alias("path"),
                       F.when(F.instr("url", "://") > 0, address(F.col("url"))).alias("address"))
    ruled = rule_of(urls, rules).checkpoint()
    groups = connected_components(edges).withColumnRenamed("node", "address")
    grouped = ruled.join(groups, "address", "left").withColumn("alias", F.coalesce("component", "address"))
    named = grouped.filter("alias IS NOT NULL").groupBy("alias").agg(F.min("own").alias("spread"))  # 'allow' sorts before 'block'
    verdict = F.coalesce("own", "spread", F.lit("allow"))
    judged = grouped.join(named, "alias", "left").select(F.col("url").alias("_url"), "host", "path", "rule", verdict.alias("verdict"))
    found = pages.select("page_id", "url").join(judged, F.col("url") == F.col("_url"), "left")
    return found.select("page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule",
                        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
