"""URL rules matched by a sorted sweep.

A host read from its last label ("com.example.blog") turns "this host and all its subdomains" into an
interval of keys. Pages and rules are sorted by that key together, and one sweep keeps the stack of
host rules whose interval is still open; a page is judged by the rules on the stack alone. Pages are
dealt out over tasks by ranges of keys, and a range that one large host fills is dealt out again by a
hash; every task also gets the rules whose interval touches its range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighyard.llm.frames import LOWER, UPPER

_END = "\x01"  # closes a host label; sorts before every character that hosts use


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next / ? or #, in lower case; '' without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; '' without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each closed; '' for no host."""
    labels = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END), F.lit(_END))
    return F.when(host == "", F.lit("")).otherwise(labels)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge sorted rows: rules open, pages read the stack. Memory: the open rules and one batch."""
    task, stack = None, []  # stack of (key, rules of that host, longest first)
    for batch in batches:
        columns = batch.to_pydict()
        rules, verdicts, keep = [], [], []
        for i, (at, key, path, rule, verdict) in enumerate(zip(
                columns["__task"], columns["__key"], columns["path"], columns["rule"], columns["verdict"])):
            if at != task:
                task, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((path, rule, verdict))
                continue
            fits = [(len(rule), len(host), rule, verdict) for host, own in stack
                    for prefix, rule, verdict in own if path.startswith(prefix)]
            best = max(fits, default=(0, 0, None, None))
            keep.append(i)
            rules.append(best[2])
            verdicts.append(best[3])
        if keep:
            pages = batch.take(pa.array(keep, pa.int64()))
            names = [n for n in batch.schema.names if n not in ("__task", "__key", "__kind", "rule", "verdict")]
            yield pa.RecordBatch.from_arrays(
                [*(pages.column(n) for n in names), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                [*names, "rule", "verdict"])


class _Ranges:
    """Ranges of keys, each with one or more tasks. Range i holds the keys from cut i - 1 up to cut i."""

    def __init__(self, cuts: dict[str, int]):
        self.cuts = sorted(cuts, key=lambda c: c.encode())
        self.bytes = [c.encode() for c in self.cuts]
        self.first = [0, 1]  # first task of each range, and the end
        for c in self.cuts:
            self.first.append(self.first[-1] + cuts[c])

    def of_page(self, key: str, dice: int) -> int:
        """The page's task. Only pages of the host that begins a range are spread over its tasks."""
        at = bisect_right(self.bytes, key.encode())
        spread = at and self.cuts[at - 1] == key
        return self.first[at] + (dice % (self.first[at + 1] - self.first[at]) if spread else 0)

    def of_rule(self, key: str) -> range:
        """All tasks of the ranges that may hold the rule's host or a subdomain of it."""
        start = at = bisect_right(self.bytes, key.encode())
        while at < len(self.cuts) and self.cuts[at].startswith(key):
            at += 1
        return range(self.first[start], self.first[at + 1])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id", url: str = "url",
               rows_per_task: int = 1_000_000) -> DataFrame:
    """Judge every page's url by the longest rule that fits it.

    `rules` has host, path and verdict (any further columns are ignored). A rule fits its host and all
    subdomains if the url's path starts with the rule's path. Among fitting rules the one with the
    longest host + path wins, then the longest host, then the greater text. Returns the key, host, path,
    rule (host + path; null if none fits) and verdict (`default` if none fits). A null url has an empty
    host and path. Every row of `pages` gives one row, repeated ones too. Rules with a null host or path
    count as empty there; repeated rules count once, and of two verdicts for one rule the greater wins.
    """
    spark = pages.sparkSession
    parsed = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parsed = parsed.withColumn("__key", host_key(F.col("host")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = _Ranges(_cuts(parsed.groupBy("__key").agg(F.count(F.lit(1)).alias("n")), tasks, rows_per_task))

    @F.pandas_udf("bigint")
    def page_task(keys: pd.Series, dice: pd.Series) -> pd.Series:
        return pd.Series([ranges.of_page(k, d) for k, d in zip(keys, dice)], dtype="int64")

    @F.pandas_udf("array<bigint>")
    def rule_tasks(keys: pd.Series) -> pd.Series:
        return pd.Series([list(ranges.of_rule(k)) for k in keys])

    clean = rules.select(F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("host"),
                         F.coalesce("path", F.lit("")).alias("path"), "verdict")
    clean = clean.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("__key", host_key(F.col("host")))
    rows = parsed.withColumns({
        "__task": page_task("__key", F.xxhash64(F.col(key), F.col("path"))),
        "rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string"), "__kind": F.lit(1)})
    kind = dict(pages.dtypes)[key]
    events = rows.unionByName(clean.select(
        F.lit(None).cast(kind).alias(key), "host", "path", "__key", F.explode(rule_tasks("__key")).alias("__task"),
        F.concat("host", "path").alias("rule"), "verdict", F.lit(0).alias("__kind")))
    ordered = events.repartition(tasks, "__task").sortWithinPartitions("__task", "__key", "__kind")
    judged = ordered.mapInArrow(_sweep, f"`{key}` {kind}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _cuts(hosts: DataFrame, tasks: int, rows_per_task: int) -> dict[str, int]:
    """Keys at which a new range begins, with the number of tasks that share the range. At most two for
    each task: hosts above a task's share stand alone, the others are cut at quantiles."""
    total = hosts.agg(F.sum("n")).first()[0] or 0
    share = max(1, min(rows_per_task, -(-total // tasks)))
    large = {r["__key"]: -(-r["n"] // share) for r in hosts.where(F.col("n") > share).collect()}
    others = hosts.where(F.col("n") <= share)
    # The sorted keys of a sample spread over the hosts are enough: a cut only balances the work.
    wanted = max(1, tasks)
    sample = [r[0] for r in others.orderBy(F.xxhash64("__key")).limit(20 * wanted).select("__key").collect()]
    sample.sort()
    cuts = {k: 1 for k in sample[10::20]}
    return cuts | {k: n for k, n in large.items()}
