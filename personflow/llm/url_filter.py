"""Judging the addresses of web pages by rules and by the reputation of hosts.

Rules allow or block a host with all its subdomains, or some of their paths.
Pages that a rule judges tell how the others of their host are likely to be:
each host's share of blocked pages is estimated by empirical Bayes. The estimate
for a host leans on that of its registered domain, that on its public suffix,
and that on all pages, the more so the fewer judged pages there are. A page
without a rule is blocked only when its host is surely mostly bad.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import join_small, packed, saved

ALLOW, BLOCK = "allow", "block"
# Verdict, host and path of every rule.
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# A host is bad when more than this share of its pages is, with 95 % certainty.
MAX_BAD_SHARE = 0.5
CERTAINTY = 1.645  # in standard deviations
# Least and greatest likeness of pages with the same host, domain or suffix.
LIKENESS = (0.001, 0.5)

# Two-part suffixes such as co.uk have a general name before the country.
SUFFIX = r"(?:^|\.)((?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*)$"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z in lower case; empty for null and for other texts."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each host with the list of rules for it and the domains above it, the
    longest first, as ``host_rules``; hosts without any are left out."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    each = hosts.select("host", F.explode(above).alias("fits"))
    rule = F.struct(
        (-F.length(F.concat("rule_host", "rule_path"))).alias("shorter"),
        (F.col("rule_verdict") != BLOCK).alias("milder"),
        F.col("rule_path").alias("path"),
        F.col("rule_host").alias("host"),
        F.col("rule_verdict").alias("verdict"),
    )
    found = join_small(each, rules, F.col("fits") == F.col("rule_host"))
    return found.groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("host_rules"))


def _matched(rows: DataFrame, host_rules: DataFrame) -> DataFrame:
    """Add ``rule``, the first in the list of the host that fits the path."""
    fitting = F.filter("host_rules", lambda rule: F.startswith(F.col("path"), rule.path))
    known = host_rules.withColumnRenamed("host", "of_host")
    return join_small(rows, known, F.col("host") == F.col("of_host"), "left").withColumn("rule", F.get(fitting, F.lit(0)))


def _estimate(counts: DataFrame, key: str, expected: Column) -> DataFrame:
    """Add the ``weight`` of what is expected, in judged pages, and the
    estimated bad ``share`` of every group.

    The weight comes from how far the groups really scatter around what is
    expected of them, by the moments of the beta-binomial distribution."""
    counts = saved(counts.withColumn("expected", expected), f"reputation-{key}")
    off = F.pow(F.col("bad") - F.col("judged") * F.col("expected"), 2) / (F.col("expected") * (1 - F.col("expected")))
    sums = counts.agg(
        F.sum(off - F.col("judged")).alias("extra"), F.sum(F.col("judged") * (F.col("judged") - 1.0)).alias("pairs")
    ).first()
    likeness = min(max((sums["extra"] or 0.0) / (sums["pairs"] or 1.0), LIKENESS[0]), LIKENESS[1])
    weight = 1 / likeness - 1
    share = (F.col("bad") + weight * F.col("expected")) / (F.col("judged") + weight)
    return counts.withColumns({"weight": F.lit(weight), "share": share})


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """The estimated bad ``share`` of every ``host``, and ``surely_bad``, the
    bound that it exceeds with 95 % certainty.

    ``outcomes`` has one row per host with its number of ``judged`` pages and
    how many of those are ``bad``. Hosts without judged pages are estimated from
    their domain."""
    name = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    suffix = F.when(name.rlike(r"^[0-9.]+$|^\["), name).otherwise(F.regexp_extract(name, SUFFIX, 1))
    domain = F.when(name == suffix, name).otherwise(
        F.concat(F.substring_index(F.expr("left(name, length(name) - length(suffix) - 1)"), ".", -1), F.lit("."), "suffix")
    )
    hosts = outcomes.withColumn("name", name).withColumn("suffix", suffix).withColumn("domain", domain).drop("name")
    totals = [F.sum(c).alias(c) for c in ("judged", "bad")]
    everything = hosts.agg(*totals).first()
    overall = ((everything["bad"] or 0) + 0.5) / ((everything["judged"] or 0) + 1)
    suffixes = _estimate(hosts.groupBy("suffix").agg(*totals), "suffix", F.lit(overall))

    def below(groups: DataFrame, key: str, parents: DataFrame, parent: str) -> DataFrame:
        expected = parents.select(F.col(parent).alias("parent"), F.col("share").alias("parent_share"))
        joined = join_small(groups, expected, F.col(parent) == F.col("parent"))
        return _estimate(joined.drop("parent"), key, F.col("parent_share"))

    domains = below(hosts.groupBy("domain", "suffix").agg(*totals), "domain", suffixes, "suffix")
    judged = below(hosts, "host", domains, "domain")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("judged") + F.col("weight") + 1))
    return judged.select("host", "share", (F.col("share") - CERTAINTY * spread).alias("surely_bad"))


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]] | DataFrame = RULES,
    url_col: str = "url",
    max_bad_share: float = MAX_BAD_SHARE,
) -> DataFrame:
    """Every row of ``pages`` as ``page``, with host, path, the ``rule`` that
    fits (host and path; null if none), the ``verdict`` (allow or block) and
    ``surely_bad``, the bound on the bad share of its host.

    ``rules`` holds verdict, host and path of each rule. The longest one that
    fits decides; of equal ones, one that blocks. A null url, or one without
    ``://``, has an empty host and path and is judged like a host of that name.
    Repeated rows count as often as they come and are judged alike. Without
    judged pages nothing is blocked, and an empty table gives an empty result."""
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    rules = rules.toDF("rule_verdict", "rule_host", "rule_path")
    url = F.col(f"`{url_col}`")
    places = pages.select(url_host(url).alias("host"), url_path(url).alias("path"))
    host_rules = saved(_rules_of_hosts(places.select("host").distinct(), rules), "host-rules")
    verdict = F.col("rule.verdict")
    outcomes = (
        _matched(places, host_rules)
        .groupBy("host")
        .agg(F.count(verdict).alias("judged"), F.count_if(verdict == BLOCK).alias("bad"))
    )
    reputations = host_reputations(saved(outcomes, "host-outcomes"))
    known = saved(reputations.join(host_rules, "host", "left"), "known-hosts")
    rows = pages.select(packed(pages).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"))
    reputed = F.when(F.col("surely_bad") > max_bad_share, BLOCK).otherwise(ALLOW)
    return _matched(rows, known).select(
        "page",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce(verdict, reputed).alias("verdict"),
        "surely_bad",
    )
