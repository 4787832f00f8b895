"""URL filtering that sees through redirects.

Rules block or allow a host with its subdomains, below a path.  A page that no
rule names is blocked when it is another address of a blocked page: redirects
and canonical links join addresses into groups, and a block of one address
holds for its whole group.  A rule that allows an address outright is stronger
than a block it would inherit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import load
from sightline.llm.components import connected_components
from sightline.operators.sizes import fits_broadcast


class Rule(NamedTuple):
    action: str     # "block" or "allow"
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``action`` of the longest rule that fits, for urls with one.

    ``urls`` has distinct ``url``; ``rules`` has ``action``, ``host`` and
    ``path``.  Rules of equal length are told apart by their text.
    """
    labels = F.split(host_of(F.col("url")), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = rules.select("action", F.col("host").alias("parent"), F.col("path").alias("below"),
                         F.concat("host", "path").alias("rule"))
    if fits_broadcast(known):
        known = F.broadcast(known)
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "action")).alias("best")
    return (urls.select("url", path_of(F.col("url")).alias("path"), F.explode(parents).alias("parent"))
                .join(known, "parent").where(F.startswith("path", F.col("below")))
                .groupBy("url").agg(best).select("url", "best.rule", "best.action"))


def address(url: Column) -> Column:
    """The url without its fragment, which is never sent to a server; scheme and host A-Z lower-cased."""
    site = F.regexp_extract(url, r"^[^:/?#]*://[^/?#]*", 0)
    rest = F.regexp_replace(F.substr(url, F.length(site) + 1), r"(?s)#.*$", "")
    return F.concat(F.translate(site, _UPPER, _LOWER), rest)


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url`` and ``alias`` for every canonical link and every redirect that a page declares."""
    html = F.col(html_col)
    canonical = F.regexp_extract(F.regexp_extract(
        html, r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0),
        r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    redirect = F.regexp_extract(F.regexp_extract(
        html, r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0),
        r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    site = F.regexp_extract(url_col, r"^[^:/?#]*://[^/?#]*", 0)
    found = (pages.where(F.col(url_col).isNotNull() & html.isNotNull())
                  .select(address(F.col(url_col)).alias("url"), site.alias("site"),
                          path_of(F.col(url_col)).alias("path"),
                          F.explode(F.array(canonical, redirect)).alias("to"))
                  .where(F.col("to") != ""))
    whole = (F.when(F.startswith("to", F.lit("//")), F.concat(F.regexp_extract("site", "^[^:]*:", 0), "to"))
              .when(F.startswith("to", F.lit("/")), F.concat("site", "to"))
              .when(F.contains("to", F.lit("://")), F.col("to"))
              .otherwise(F.concat("site", F.coalesce(F.nullif(F.regexp_extract("path", "^.*/", 0), F.lit("")),
                                                     F.lit("/")), "to")))
    return found.select("url", address(F.regexp_replace(whole, "&amp;", "&")).alias("alias"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``rule`` (NULL if none fits) and ``verdict`` (``block`` or ``allow``).

    ``links`` has ``url`` and ``alias``.  The verdict is that of the longest
    fitting rule; without one, ``block`` if any address of the page's group is
    blocked by a rule, else ``allow``.  NULL urls and urls without ``://`` fit
    no rule and are allowed.  Input columns named ``rule`` or ``verdict`` are
    replaced.
    """
    pages = pages.drop("rule", "verdict").withColumn("__url", F.col(url_col))
    links = links.select(address(F.col("url")).alias("url"), address(F.col("alias")).alias("alias"))
    groups = connected_components(links, "url", "alias").select(F.col("node").alias("url"), "component")
    # Rules look at a page's own url, links lead to its address.
    named = match_rules(pages.select(F.col("__url").alias("url")).union(groups.select("url"))
                             .where(F.col("url").isNotNull()).distinct(), rules)
    blocked = groups.join(named.where("action = 'block'").select(address(F.col("url")).alias("url")).distinct(), "url")
    inherited = groups.join(blocked.select("component").distinct(), "component").select(
        F.col("url").alias("__address"), F.lit("block").alias("__inherited"))
    own = named.select(F.col("url").alias("__url"), "rule", F.col("action").alias("__action"))
    return (pages.withColumn("__address", address(F.col("__url")))
                 .join(own, "__url", "left").join(inherited, "__address", "left")
                 .withColumn("verdict", F.coalesce("__action", "__inherited", F.lit("allow")))
                 .drop("__url", "__address", "__action", "__inherited"))


def page_verdicts(spark: SparkSession, tables_dir: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = load(spark, tables_dir, "pages")
    listed = spark.createDataFrame(list(rules), "action string, host string, path string")
    judged = judge_urls(pages.select("page_id", "url"), listed, alias_links(pages))
    return judged.select("page_id", host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"), "rule", "verdict")
