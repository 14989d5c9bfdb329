"""Allow and block decisions for web addresses that also reach their aliases.

Rules name a host, which covers its subdomains, and the beginning of a path.  An address
that no rule fits takes part in the decisions of its aliases: pages that redirect to it or
name it as their canonical address, and what those are linked with in turn.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import urldefrag, urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.groups import connected_components, join_spread
from clickpulse.operators.ordered import materialize

ALLOW, BLOCK = "allow", "block"
#: Up to so many rules (about 10 MB) are sent to all tasks; more are joined by a shuffle.
RULES_SENT = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_TAGS = r"(?i)<(?:link|meta)\b[^<>]*+>"
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _attribute(tag: Column, name: str) -> Column:
    found = [F.regexp_extract(tag, rf"(?is)[\s\"']{name}\s*=\s*{value}", 1)
             for value in (r'"([^"]*)"', r"'([^']*)'", r"([^\s\"'>]+)")]
    return F.coalesce(*[F.when(x != "", x) for x in found])


def _resolved(base: pd.Series, target: pd.Series) -> pd.Series:
    def one(page: str, link: str) -> str | None:
        try:
            return urldefrag(urljoin(page, link.strip().replace("&amp;", "&"))).url
        except ValueError:
            return None
    return pd.Series([one(b, t) for b, t in zip(base, target)], dtype=object)


def page_aliases(pages: DataFrame) -> DataFrame:
    """``url, alias``: the canonical addresses and redirects that the ``html`` of pages names.

    Reads ``<link rel=canonical>`` and ``<meta http-equiv=refresh>`` outside comments and
    scripts.  Relative addresses are resolved.  A null ``url`` or ``html`` has no aliases.
    """
    named = pages.where(F.col("url").isNotNull() & F.col("html").rlike(r"(?i)canonical|http-equiv")).select(
        "url", F.explode(F.regexp_extract_all(F.regexp_replace("html", _HIDDEN, " "), F.lit(_TAGS), F.lit(0))).alias("tag"))
    canonical = F.when(_attribute(F.col("tag"), "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"), _attribute(F.col("tag"), "href"))
    refresh = F.when(F.lower(_attribute(F.col("tag"), "http-equiv")) == "refresh",
                     F.regexp_extract(_attribute(F.col("tag"), "content"), r"(?is);\s*url\s*=\s*['\"]?([^'\"]+)", 1))
    target = F.coalesce(canonical, refresh)
    return (named.select("url", target.alias("target")).where("target <> ''")
            .select("url", F.pandas_udf(_resolved, "string")("url", "target").alias("alias")).where("alias is not null"))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``node, rule, verdict`` of the longest rule that fits each address (``node, host, path``, nodes distinct).

    ``rules`` has ``host, path, verdict``.  Of two rules of equal text, one that allows wins.
    """
    # a.b.c gives a.b.c, b.c and c, as far as rules have so many parts: a rule for a host fits its subdomains.
    most = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1))).first()[0]
    suffixes = F.transform(F.sequence(F.lit(1), F.lit(most)), lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    kept = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "verdict")
    kept = F.broadcast(kept) if rules.limit(RULES_SENT + 1).count() <= RULES_SENT else kept
    rule = F.concat("_host", "_path")
    best = F.max(F.struct(F.length(rule), (F.col("verdict") == ALLOW).alias("allows"), rule.alias("rule"), "verdict"))
    return (addresses.select("node", "path", F.explode(F.array_distinct(suffixes)).alias("_host")).join(kept, "_host")
            .where(F.startswith("path", "_path")).groupBy("node").agg(best.alias("best")).select("node", "best.rule", "best.verdict"))


def judge_pages(pages: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url, html``).

    ``rules`` are ``(host, path, verdict)``; ``redirects`` (``url, alias``) adds links seen while
    crawling.  The longest fitting rule decides.  Addresses without one follow their aliases,
    those without a page included: allowed if a rule allows one of them, otherwise blocked if
    a rule blocks one, and allowed when no rule fits any.  Repeated rows get equal results; a
    null address has an empty host and path, no aliases, and is allowed.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    # Fragments name places in one resource, so they don't tell addresses apart.
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"(?s)#.*", "")

    def named(url: Column) -> Column:
        return F.md5(url)

    links = page_aliases(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "alias").where("url is not null and alias is not null"))
    links = materialize(links.select(F.regexp_replace("url", r"(?s)#.*", "").alias("url"), F.regexp_replace("alias", r"(?s)#.*", "").alias("alias")))
    listed = pages.select("page_id", "url", address.alias("address"))
    addresses = materialize(
        listed.select("address", F.lit(1).alias("n"))
        .unionByName(links.select(F.explode(F.array("url", "alias")).alias("address"), F.lit(0).alias("n")))
        .groupBy("address").agg(F.sum("n").alias("n")).withColumn("node", named(F.col("address"))))
    ruled = fitting_rules(addresses.select("node", host_of(F.col("address")).alias("host"), path_of(F.col("address")).alias("path")), rules)
    groups = connected_components(links.select(named(F.col("url")).alias("a"), named(F.col("alias")).alias("b")))
    decided = (groups.join(ruled, "node", "left").groupBy("component")
               .agg(F.min("verdict").alias("group_verdict"), F.count("*").alias("size")))  # "allow" < "block"
    grouped = join_spread(groups, decided, "component", groups.count(), "size").select("node", "group_verdict")
    judged = (addresses.join(ruled, "node", "left").join(grouped, "node", "left")
              .select("address", "n", "rule", F.coalesce("verdict", "group_verdict", F.lit(ALLOW)).alias("verdict")))
    total = addresses.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return join_spread(listed, judged, "address", total, "n").select(
        "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule", "verdict")
