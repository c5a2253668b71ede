"""Judge web captures by dated URL lists: each by the entries that were active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rule_form(rule: Column | str) -> Column:
    """A listed rule as captures spell it: in lower case, without empty path parts and final slash."""
    return F.array_join(F.filter(F.split(F.lower(rule), "/"), lambda part: part != ""), "/")


def active_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals (list, rule, valid_from, valid_to) of dated list entries.

    Entries (list, rule, listed, changed_at) add a rule (listed true) or take it off. An interval
    ends where the next entry of the rule begins; the last one is open (null). Of entries of the same
    time, one that adds wins. Entries with a null rule or time are ignored, repeated ones count once.
    Rules that differ only in case or in empty path parts ("a.com/ads/", "A.com//ads") are one rule.
    """
    entries = entries.where("rule is not null and changed_at is not null").withColumn("rule", _rule_form("rule")).groupBy("list", "rule", "changed_at")
    entries = entries.agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "rule").orderBy("changed_at"))
    intervals = entries.withColumn("valid_to", following).where("listed")
    return intervals.select("list", "rule", F.col("changed_at").alias("valid_from"), "valid_to")


def url_host(url: Column | str) -> Column:
    """Host of a web address in lower case, without user, port and final dots; null if it has none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@\\\s]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def _rules_of(host: Column, url: Column) -> Column:
    """All rules that would cover an address: its host, the domains above, and the host with each leading part of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"//[^/?#\\]*/([^?#]*)", 1)
    folders = F.filter(F.split(F.lower(path), "/"), lambda part: part != "")
    starts = F.transform(
        F.when(F.size(folders) > 0, F.sequence(F.lit(1), F.size(folders))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i), "/")),
    )
    return F.array_distinct(F.concat(domains, starts))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Captures (url, fetched_at, any more columns) with what the lists said when they were fetched.

    A rule is a domain, which covers its subdomains, or a host with the beginning of a path
    ("example.com/ads"). Adds host, blocked, rule (the most specific active one, the first of equal
    length) and lists (those with an active rule, sorted); columns of these names are replaced. A capture
    without host or time is not blocked. Captures of one address at one time are judged once, so a popular
    page costs one row.
    """
    own = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).where("_url is not null and _at is not null").distinct()
    own = own.withColumn("_rule", F.explode(_rules_of(url_host("_url"), F.col("_url"))))
    active = active_intervals(entries)
    during = (F.col("_rule") == active.rule) & (F.col("_at") >= active.valid_from) & (active.valid_to.isNull() | (F.col("_at") < active.valid_to))
    found = own.join(active, during).groupBy("_url", "_at").agg(
        F.min(F.struct(-F.length("rule"), "rule"))["rule"].alias("_active"), F.array_sort(F.collect_set("list")).alias("_lists")
    )
    capture = F.col("capture")
    judged = captures.select(F.struct("*").alias("capture")).join(found, (capture["url"] == F.col("_url")) & (capture["fetched_at"] == F.col("_at")), "left")
    return judged.select(
        *[capture[c].alias(c) for c in captures.columns if c not in ("host", "blocked", "rule", "lists")],
        url_host(capture["url"]).alias("host"),
        F.col("_active").isNotNull().alias("blocked"),
        F.col("_active").alias("rule"),
        F.coalesce("_lists", F.array().cast("array<string>")).alias("lists"),
    )
