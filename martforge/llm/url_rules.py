"""URL rules that follow redirects and canonical links.

A rule names a host and a path prefix, and fits that host and its subdomains.
Where no rule fits a page, its aliases decide: pages joined by redirects or
canonical links, directly or through others, form a component.  If a rule
allows any address of it the page is allowed, else it is blocked if a rule
blocks one, else allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import free_name
from martforge.operators.components import connected_components

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]

#: Addresses that a page's head names as its own, or sends the reader on to.
CANONICAL = (r"""(?i)<link\b[^>]*\brel=["']?canonical["']?[^>]*\bhref=["']?([^"'\s>]+)""",
             r"""(?i)<link\b[^>]*\bhref=["']?([^"'\s>]+)["']?[^>]*\brel=["']?canonical\b""",
             r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*\burl=["']?([^"'\s>]+)""",
             r"""(?i)<meta\b[^>]*\burl=["']?([^"'\s>]+)[^>]*\bhttp-equiv=["']?refresh\b""")
#: Address that a page's relative links start from, if not its own.
BASE = r"""(?i)<base\b[^>]*\bhref=["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path; both empty without ``://`` or for null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def address(url: Column) -> Column:
    """What stays equal between addresses of one page: not the scheme, the
    case of the host, the fragment or tracking parameters.  Null without host."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)utm_[^&]*", ""), "^&", "")
    return F.when(host != "", F.concat(F.lit("https://"), host, path,
                                       F.when(query != "", F.concat(F.lit("?"), query))
                                       .otherwise("")))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; else null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                      F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` segments carried out."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    above = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", above(done)).when(part == ".", done)
        .otherwise(F.concat(done, F.array(part)))))
    return F.when(path.contains("/."), F.array_join(kept, "/")).otherwise(path)


def resolved(target: Column, base: Column) -> Column:
    """``target`` as a full address, as a link on the page ``base`` means it.
    A relative one is null if ``base`` has no host."""
    part = lambda k: F.regexp_extract(base, r"^(([^:/?#]+:)//[^/?#]+)([^?#]*)", k)
    site, scheme, path = part(1), part(2), part(3)
    own, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"[?#].*$", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"^/(.*/)", 1))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(site == "", F.lit(None))
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("/"), F.concat(site, _without_dots(own), rest))
            .when(target.startswith("?"), F.concat(site, path, target))
            .when(target.startswith("#"), base)
            .otherwise(F.concat(site, _without_dots(F.concat(folder, own)), rest)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (url, alias) from canonical links and refresh redirects; relative
    ones are resolved against the page's base or its own address."""
    found = F.array(*[F.regexp_extract(html, p, 1) for p in CANONICAL])
    links = (pages.select(F.col(url).alias("url"), F.regexp_extract(html, BASE, 1).alias("base"),
                          F.explode(found).alias("target"))
             .where(F.col("target") != ""))
    base = F.when(F.col("base") == "", F.col("url")).otherwise(resolved(F.col("base"), F.col("url")))
    return (links.select("url", "target", base.alias("base"))
            .select("url", resolved(F.col("target"), F.col("base")).alias("alias"))
            .where(F.col("alias").contains("://")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[UrlRule] = RULES,
               url: str = "url", into: str = "judged") -> DataFrame:
    """``pages`` with the struct ``into``: host, path, rule and verdict.

    ``links`` has pairs of addresses (url, alias) that lead to one page, in
    either direction; their ends need not be in ``pages``.  ``rule`` is null
    where aliases or the default decided.  A null url is allowed.
    """
    known, at = free_name(pages, f"{into}_rule"), free_name(pages, f"{into}_address")
    groups = connected_components(
        links.select(address(F.col("url")).alias("url"), address(F.col("alias")).alias("alias")),
        "url", "alias").withColumn("found", fitting_rule(*host_and_path(F.col("node")), rules))
    says = lambda verdict: F.max(F.coalesce(F.col("found.verdict") == verdict, F.lit(False)))
    blocked = (groups.groupBy("component").agg(says("allow").alias("allowed"),
                                               says("block").alias("blocked"))
               .where(F.col("blocked") & ~F.col("allowed")))
    blocked = groups.join(blocked, "component", "left_semi").select(F.col("node").alias(at))
    host, path = host_and_path(F.col(url))
    marked = free_name(pages, f"{into}_blocked")
    return (pages.withColumn(known, fitting_rule(host, path, rules))
            .withColumn(at, F.when(F.col(known).isNull(), address(F.col(url))))
            .join(blocked.withColumn(marked, F.lit(True)), at, "left")
            .withColumn(into, F.struct(
                host.alias("host"), path.alias("path"), F.col(known)["rule"].alias("rule"),
                F.coalesce(F.col(known)["verdict"], F.when(F.col(marked), F.lit("block")),
                           F.lit("allow")).alias("verdict")))
            .drop(known, at, marked))
