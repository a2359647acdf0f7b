"""Allow and block rules for URLs by host and path, as a sort-merge range join.

A host is written with its labels reversed and closed (``www.example.com`` ->
``com.example.www.``), so a rule's host covers exactly the keys that start with
its own: an interval.  Rules and distinct URL addresses are cut into key ranges
and sorted; one sweep per range keeps a stack of the nested rules that are open
at the current key.  A range that begins inside a rule's interval receives that
rule too.  Ranges are cut over (host key, path), so one host may span many.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_PAST_ALL = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.regexp_extract(url, _URL, 2)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _assigner(cuts: list[tuple[str, str]]):
    """Send each address to its range, and each rule to every range that its interval meets."""

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            spans = [range(bisect_left(cuts, (k, "")), bisect_right(cuts, (k + _PAST_ALL, "")) + 1) if rule
                     else (bisect_right(cuts, (k, p)),) for k, p, rule in zip(f["key"], f["path"], f["is_rule"])]
            yield f.assign(range=spans).explode("range").astype({"range": "int64"})

    return assign


class _OpenHost:
    """The rules of one host while the sweep is inside its interval."""

    def __init__(self, key: str):
        self.key, self.rules, self.lengths = key, {}, []

    def add(self, path: str, host: str, verdict: str) -> None:
        if path not in self.rules or verdict == "block":
            self.rules[path] = (host, verdict)
            self.lengths = sorted({len(p) for p in self.rules}, reverse=True)

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if n <= len(path) and path[:n] in self.rules), None)


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge sorted addresses; rules come before the addresses of the same key."""
    current, stack = None, []
    for f in frames:
        out = []
        for part, key, is_rule, host, path, verdict in f[["range", "key", "is_rule", "host", "path", "verdict"]].itertuples(index=False):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_rule:
                if not stack or stack[-1].key != key:
                    stack.append(_OpenHost(key))
                stack[-1].add(path, host, verdict)
                continue
            fits = [(len(level.key) + len(p), len(level.key), *level.rules[p], p)
                    for level in stack if (p := level.longest(path)) is not None]
            _, _, rule_host, found, rule_path = max(fits, default=(0, 0, None, None, None))
            out.append((host, path, None if found is None else rule_host + rule_path, found))
        yield pd.DataFrame(out, columns=["host", "path", "rule", "found"])


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow",
               ranges: int | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains when the URL's path starts with the rule's path.  The rule
    with the longest host plus path wins, then the longer host; of equal rules
    ``block`` wins.  Without a fitting rule (always so for a null URL or one
    without a host), ``rule`` is null and ``verdict`` is ``default``.  Rules with
    a null or empty host are ignored; a null rule path counts as empty.
    Repeated rows stay; other columns are kept unless they have these names.
    """
    ranges = ranges or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col(url_col))
    parts = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    addresses = parts.select("host", "path").distinct().select(
        _host_key(F.col("host")).alias("key"), F.lit(False).alias("is_rule"), "host", "path",
        F.lit(None).cast("string").alias("verdict"))
    rule_host = F.translate("host", _UPPER, _LOWER)
    intervals = rules.where(F.length("host") > 0).select(
        _host_key(rule_host).alias("key"), F.lit(True).alias("is_rule"), rule_host.alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "verdict")
    # This sample only balances the ranges; every row is joined wherever the cuts lie.
    sample = addresses.select("key", "path").orderBy(F.xxhash64("key", "path")).limit(20 * ranges).collect()
    cuts = sorted((r.key, r.path) for r in sample)[20::20]
    judged = (addresses.unionByName(intervals)
              .mapInPandas(_assigner(cuts), "key string, is_rule boolean, host string, path string, verdict string, range long")
              .repartition(ranges, "range").sortWithinPartitions("range", "key", F.desc("is_rule"), "path")
              .mapInPandas(_sweep, "host string, path string, rule string, found string"))
    return (parts.join(judged, ["host", "path"], "left")
            .select(*[parts[c] for c in parts.columns], judged["rule"], F.coalesce(judged["found"], F.lit(default)).alias("verdict")))
