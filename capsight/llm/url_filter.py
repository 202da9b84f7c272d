"""URL filtering by rules and by each host's reputation.

Labelled pages say whether a page turned out bad. A host with few of them borrows from its
registered domain, that from its suffix (``com``), and that from all pages: each level's bad pages
follow a beta-binomial around its parent's rate, whose strength is estimated from all groups of
the level. A host is blocked if even the lower posterior bound of its bad rate is over a limit, so
a few unlucky pages don't block a host of good ones.

Edge cases: a null url or one without ``://`` has an empty host and path; hosts without labelled
pages are judged by their domain's or suffix's rate; without labelled pages nothing is blocked but by rules.
Long urls are used whole, repeated pages are judged like any other, and other columns of the
tables are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.llm.frames import written

#: Suffixes of two labels under which names are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz",
                      "co.jp", "ne.jp", "or.jp", "co.kr", "co.in", "com.br", "com.cn", "com.mx",
                      "com.tr", "co.za", "com.ar", "com.tw", "com.hk", "com.sg")
#: Bounds of the estimated strength of a prior, in pages.
_WEAKEST, _STRONGEST = 1.0, 1e6


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """The host of a url with A to Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path of a url, up to its query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*([^?#]*)", 1)


def _last_labels(host: Column, more: int) -> Column:
    """The suffix of a host and ``more`` labels before it."""
    long = F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES)
    return F.when(long, F.substring_index(host, ".", -2 - more)).otherwise(F.substring_index(host, ".", -1 - more))


def suffix_of(host: Column) -> Column:
    return _last_labels(host, 0)


def domain_of(host: Column) -> Column:
    """The registered domain: one label more than the suffix."""
    return _last_labels(host, 1)


def _strength(groups: DataFrame) -> float:
    """How many pages a parent's rate counts for at most, from ``n``, ``bad`` and ``parent`` of all groups.

    The spread of the groups around their parents' rates beyond that of chance gives the
    correlation of pages within a group (method of moments).
    """
    n, p = F.col("n"), F.col("parent.rate")
    spread, pages, pairs = groups.where((p > 0) & (p < 1)).agg(
        F.sum((F.col("bad") - n * p) ** 2 / (p * (1 - p))), F.sum("n"),
        F.sum(n.cast("double") * (n - 1))).first()
    correlation = (spread - pages) / pairs if pairs else 0.0
    return min(max(1 / correlation - 1, _WEAKEST), _STRONGEST) if correlation > 0 else _STRONGEST


def _shrunken(groups: DataFrame, strength: float) -> DataFrame:
    """Replace ``parent`` (rate, pages) of groups by their own: the rate, and the pages it rests on.

    A parent's rate never counts for more pages than it rests on itself.
    """
    prior = F.least(F.lit(strength), F.col("parent.pages"))
    pages = F.coalesce("n", F.lit(0)) + prior
    rate = (F.coalesce("bad", F.lit(0)) + prior * F.col("parent.rate")) / pages
    return groups.withColumn("own", F.struct(rate.alias("rate"), pages.alias("pages"))).drop("parent")


def judge_hosts(hosts: DataFrame, outcomes: DataFrame, limit: float, z: float) -> DataFrame:
    """``host, bad_rate, bad_rate_bound, method`` for each of ``hosts``, learned from ``outcomes``."""
    def placed(df: DataFrame) -> DataFrame:
        return df.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))})

    known = written(placed(outcomes.where("bad is not null").groupBy(host_of(F.col("url")).alias("host"))
                           .agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count(F.lit(1)).alias("n"))),
                    "host-outcomes")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bad", "n")]
    bad, n = known.agg(*sums).first()
    overall = F.struct(F.lit((bad + 0.5) / (n + 1)).alias("rate"), F.lit(n + 1.0).alias("pages"))

    suffixes = known.groupBy("suffix").agg(*sums).withColumn("parent", overall)
    suffixes = _shrunken(suffixes, _strength(suffixes)).select("suffix", F.col("own").alias("of_suffix"))
    domains = known.groupBy("domain", "suffix").agg(*sums).join(suffixes, "suffix").withColumnRenamed("of_suffix", "parent")
    domains = _shrunken(domains, _strength(domains)).select("domain", F.col("own").alias("of_domain"))
    strength = _strength(known.join(domains, "domain").withColumnRenamed("of_domain", "parent"))

    judged = _shrunken(
        placed(hosts).join(known.select("host", "bad", "n"), "host", "left").join(domains, "domain", "left")
        .join(suffixes, "suffix", "left").withColumn("parent", F.coalesce("of_domain", "of_suffix", overall)), strength)
    rate, pages = F.col("own.rate"), F.col("own.pages")
    bound = F.greatest(F.lit(0.0), rate - z * F.sqrt(rate * (1 - rate) / (pages + 1)))
    return (judged.select("host", rate.alias("bad_rate"), bound.alias("bad_rate_bound"))
            .withColumn("method", F.when(F.col("bad_rate_bound") > limit, "block").otherwise("allow")))


def _rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules of each host and the domains above it, longest first: ``host, rules``."""
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.", -1)
    above = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))),
                        lambda i: F.array_join(F.slice(labels, -i, i), "."))
    rule = F.concat("rule_host", "path")
    return (hosts.select("host", F.explode(above).alias("rule_host"))
            .join(rules.withColumnRenamed("host", "rule_host"), "rule_host")
            .groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
                F.length(rule).alias("length"), rule.alias("rule"), "path", "verdict")), asc=False).alias("rules")))


def filter_urls(pages: DataFrame, rules: DataFrame, outcomes: DataFrame, limit: float = 0.5,
                z: float = 1.645) -> DataFrame:
    """Judge the url of every page: ``page_id, host, path, rule, verdict, bad_rate, bad_rate_bound``.

    ``rules`` (host, path, verdict) fit their host and all its subdomains where the url's path
    starts with theirs; the longest one decides. Urls that no rule fits are judged by their host's
    reputation, learned from ``outcomes`` (url, bad): blocked if the bad rate is over ``limit``
    even at its lower bound, ``z`` standard deviations under the mean.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = written(urls.select("host").distinct(), "hosts")
    judged = (judge_hosts(hosts, outcomes, limit, z)
              .join(_rules_of_hosts(hosts, rules.select("host", "path", "verdict")), "host", "left"))
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    return (urls.join(judged, "host").withColumn("best", F.get(fitting, 0))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", "method").alias("verdict"), "bad_rate", "bad_rate_bound"))
