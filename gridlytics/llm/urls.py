"""URL filtering with redirect equivalence.

Rules allow or block hosts and paths. Pages that redirect to each other or name the
same canonical address are one resource, so a block on one of its addresses reaches
the others; an address with a rule of its own keeps that rule's verdict.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.graph import connected_components
from gridlytics.llm.tables import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (``allow`` or ``block``) for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for addresses that servers redirect to each other as a matter of course.

    Scheme, a leading ``www.``, fragment, tracking parameters and a final slash are dropped.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(?:^|&)(?:utm_\w+|ref)=[^&]*", "")
    plain = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), r"/$", ""))
    return F.when(url.contains("://"), F.when(query == "", plain).otherwise(F.concat_ws("?", plain, F.regexp_replace(query, "^&", ""))))


def resolved(base: Column, target: Column) -> Column:
    """The full address that ``target`` means on the page ``base``; null if it isn't a web address.

    ``target`` may be a full address, or leave out the scheme, the host, or the folder. Dots
    for this folder and the one above are worked out.
    """
    plain = F.trim(target)
    folder = F.regexp_extract(url_path(base), r"(?s)^(.*/)", 1)
    path = F.when(plain.startswith("/"), plain).when(plain.startswith("?"), F.concat(url_path(base), plain)).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), plain))
    steps = F.split(F.regexp_extract(path, r"(?s)^/?([^?#]*)", 1), "/")
    up = lambda seen: F.slice(seen, F.lit(1), F.greatest(F.size(seen) - 1, F.lit(0)))
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda seen, step: F.when(step == "..", up(seen)).when(step == ".", seen).otherwise(
        F.concat(seen, F.array(step))))
    inside = F.concat(F.lit("http://"), url_host(base), F.lit("/"), F.array_join(walked, "/"), F.regexp_extract(path, r"(?s)^[^?#]*(.*)$", 1))
    return (F.when(plain.startswith("//"), F.concat(F.lit("http:"), plain)).when(plain.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), plain)
            .when(plain.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), F.lit(None)).when((plain == "") | plain.startswith("#"), base)
            .when(base.contains("://"), inside))


def declared_links(pages: DataFrame) -> DataFrame:
    """``(a, b)``: from each page's address to its canonical link and to its redirect, if it has them."""
    links = []
    for pattern, word in ((_CANONICAL, "canonical"), (_REFRESH, "refresh")):
        full = resolved(F.col("url"), F.regexp_extract("html", pattern, 1))
        links.append(pages.where(F.col("html").rlike(f"(?i){word}")).select(address(F.col("url")).alias("a"), address(full).alias("b")))
    return reduce(DataFrame.unionByName, links).where("a IS NOT NULL AND b IS NOT NULL")


def fitting_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """``field`` of the longest rule that fits, or null; of rules of one length, the longer host wins."""
    ranked = sorted(rules, key=lambda r: (len(r.name), len(r.host), r.verdict == "allow"), reverse=True)
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    return F.coalesce(*[F.when(fits(r), F.lit(getattr(r, field))) for r in ranked], F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    A page that a rule fits gets the longest such rule's verdict. Any other page is
    blocked if a blocked page shares its address or is connected to it by canonical
    links, redirects in the pages or ``redirects`` (``a``, ``b``: two urls), over any
    number of steps; else it is allowed. Only blocks spread, and an explicit allow is
    never overridden. Null urls, and those without ``://``, have an empty host and path
    and are allowed. Repeated rows are judged one by one.
    """
    url = F.col("url")
    judged = saved(
        pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address"))
        .withColumns({"rule": fitting_rule(F.col("host"), F.col("path"), rules, "name"),
                      "ruled": fitting_rule(F.col("host"), F.col("path"), rules, "verdict")}), "urls")
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    groups = connected_components(links)
    blocked = judged.where("ruled = 'block' AND address IS NOT NULL").select("address").distinct()
    spread = blocked.join(groups.withColumnRenamed("node", "address"), "address").select("component").distinct()
    aliases = saved(blocked.unionByName(groups.join(spread, "component").select(F.col("node").alias("address"))).distinct()
                    .withColumn("alias_blocked", F.lit(True)), "blocked")
    return judged.join(aliases, "address", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"))
