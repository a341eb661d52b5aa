"""URL filters as a sort-merge range join.

A host's labels are reversed (``www.example.org`` becomes ``org.example.www.``), so a
rule for a host and all its subdomains covers one interval of sorted keys, and
intervals are either nested or apart.  Urls are cut into ranges of consecutive keys, rules go
to every range that their interval touches, and one sorted sweep per range
keeps the stack of rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Reversed labels, each ended by a dot; a host's key starts those of all its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Rule and verdict of each url; both inputs are one range's rows."""
    urls = urls.sort_values("key", kind="stable", ignore_index=True)
    opening = sorted(rules.itertuples(index=False), key=lambda r: r.rule_key)
    open_rules: list[tuple[str, dict[str, tuple[str, str]]]] = []
    found, upcoming = [], 0
    for key, path in zip(urls["key"], urls["path"]):
        while upcoming < len(opening) and opening[upcoming].rule_key <= key:
            rule = opening[upcoming]
            while open_rules and not rule.rule_key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if not open_rules or open_rules[-1][0] != rule.rule_key:
                open_rules.append((rule.rule_key, {}))
            open_rules[-1][1][rule.rule_path] = (rule.rule, rule.rule_verdict)
            upcoming += 1
        while open_rules and not key.startswith(open_rules[-1][0]):
            open_rules.pop()
        found.append(longest_fit(open_rules, path))
    judged = zip(urls["page_id"], urls["host"], urls["path"], found)
    return pd.DataFrame([(*page, *by_rule) for *page, by_rule in judged],
                        columns=["page_id", "host", "path", "rule", "verdict"], dtype=object)


def longest_fit(open_rules: list, path: str) -> tuple[str | None, str | None]:
    best: tuple[str | None, str | None] = (None, None)
    for _, by_path in open_rules:
        starts = by_path if len(by_path) <= len(path) else (path[:n] for n in range(len(path) + 1))
        for start in starts:
            if path.startswith(start) and start in by_path and len(by_path[start][0]) >= len(best[0] or ""):
                best = by_path[start]
    return best


def range_starts(urls: DataFrame, rows_per_range: int) -> list[tuple[str, int]]:
    """First (key, page_id) of each range of about ``rows_per_range`` urls; one host may span several."""
    ranges = max(1, -(-urls.count() // rows_per_range))
    placed = urls.select("key", "page_id").repartitionByRange(ranges, "key", "page_id")
    firsts = placed.groupBy(F.spark_partition_id()).agg(F.min(F.struct("key", "page_id")).alias("first"))
    return sorted((r["first"]["key"], r["first"]["page_id"]) for r in firsts.collect())


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
                rows_per_range: int = 50_000) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``pages`` needs page_id and url, ``rules`` host, path and verdict; other
    columns are ignored.  A rule fits its host and all subdomains if the url's
    path starts with the rule's path; the longest fitting rule decides, the
    narrower host if two are equally long.  Without one, ``rule`` is null and the verdict is ``default``.  A null
    url, or one without ``://``, has an empty host and path.  Repeated pages
    are judged one by one; of rules repeated for a host and path, the smallest verdict
    counts; rules with a null part are ignored.
    """
    urls = (pages.select(F.coalesce("page_id", F.lit(-1)).alias("order_id"), "page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
            .withColumn("key", host_key(F.col("host"))))
    keyed = urls.select("key", F.col("order_id").alias("page_id"))
    starts = range_starts(keyed, rows_per_range)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([max(0, bisect_right(starts, pair) - 1) for pair in zip(keys, ids)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_touched(keys: pd.Series) -> pd.Series:
        def touched(key: str) -> list[int]:
            first = bisect_right(starts, (key, -(1 << 63))) - 1
            last = bisect_right(starts, (key + chr(0x10FFFF), 1 << 63)) - 1
            return list(range(max(0, first), max(0, last) + 1))
        return keys.map(touched)

    one_each = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna()
                .groupBy("host", "path").agg(F.min("verdict").alias("rule_verdict")))
    placed_rules = one_each.select(
        host_key(F.col("host")).alias("rule_key"), F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"), "rule_verdict").withColumn(
        "part", F.explode(ranges_touched("rule_key")))
    placed_urls = urls.withColumn("part", range_of("key", "order_id")).drop("order_id")
    judged = placed_urls.groupBy("part").cogroup(placed_rules.groupBy("part")).applyInPandas(
        sweep, "page_id long, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
