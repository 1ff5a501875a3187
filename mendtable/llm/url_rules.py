"""Allow or block URLs by host and path rules, with a sort-merge range join.

A host written from its last label to its first ("com example blog") turns "this host and its subdomains"
into one interval of sorted keys.  Intervals nest, so a sweep over sorted URLs and interval ends knows the
stack of rules active at each URL.  URLs are dealt to parts at random, and every part sweeps all rule ends.
So one host may hold most URLs.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mendtable.llm.common import ascii_lower, shuffle_partitions

#: Ends each label of a key; the next character closes an interval.
LABEL_END, INTERVAL_END = "\x00", "\x01"


def url_host(url: str | Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str | Column) -> Column:
    """The host's labels in reverse, each with its end mark."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), LABEL_END), F.lit(LABEL_END))


def _rule_ends(rules: DataFrame) -> DataFrame:
    """(key, stack): at each interval's start and end, the rules active from there on.

    A host's stack holds the rules of the host and of all its parent domains.
    """
    stated = rules.where("host is not null and path is not null and verdict is not null").select(
        host_key("host").alias("key"), F.struct((F.length("host") + F.length("path")).alias("length"), F.concat("host", "path").alias("rule"),
                                                "path", "verdict").alias("r"))
    hosts = stated.groupBy("key").agg(F.collect_set("r").alias("own"))
    labels = F.split("key", LABEL_END)
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                        lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), LABEL_END), F.lit(LABEL_END)))
    chain = (hosts.select("key", F.explode(above).alias("parent")).join(hosts.select(F.col("key").alias("parent"), "own"), "parent")
             .groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"),
                                 F.flatten(F.collect_list(F.when(F.col("parent") != F.col("key"), F.col("own")))).alias("outer")))
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit(INTERVAL_END))
    return chain.select("key", "stack").union(chain.select(end, "outer"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``rules`` (host, path, verdict) fit their host and its subdomains where the URL's path starts with the
    rule's.  The longest host and path together win, then the later in text order.  Without a fitting
    rule, rule is null and verdict is ``default``.  A null URL has an empty host and path.  Rules with a
    null field are ignored.  page_id may repeat or be null; other columns are ignored.
    """
    parts = shuffle_partitions(pages.sparkSession)
    urls = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(parts)).cast("int").alias("part"), "page_id",
                        url_host("url").alias("host"), url_path("url").alias("path")).withColumn("key", host_key("host"))
    ends = _rule_ends(rules).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    events = urls.withColumn("is_url", F.lit(True)).unionByName(ends.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("is_url")
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    return (swept.withColumn("best", F.array_max(fitting))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
