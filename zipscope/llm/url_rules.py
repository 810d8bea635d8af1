"""Judging page addresses by host and path rules with one sorted sweep.

Host names are turned round, ``www.example.net`` to ``net.example.www.``, so a rule's host and all
its subdomains form one interval of the sorted names. Pages and rules are sorted together; a sweep
keeps the rules whose interval is open on a stack, innermost last.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import stored

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Verdict on a page that no rule fits.
OTHERWISE = "allow"


def host_and_path(url: str = "url") -> list:
    """Columns ``host`` and ``path`` of an address; both empty for null or without ``://``."""
    def part(pattern: str):
        return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = F.translate(part("(?s)^.*?://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)
    return [host.alias("host"), part("(?s)^.*?://[^/?#]*([^?#]*)").alias("path")]


def host_key(host: str = "host"):
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def _sweep(batches: Iterable[pa.RecordBatch], otherwise: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by part and key, rules ahead of pages. A stack entry holds the rules of one host by path."""
    part, stack = None, []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["part"] != part:
                part, stack = row["part"], []
            key, path = row["key"], row["path"]
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row["verdict"] is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                _, rules, lengths = stack[-1]
                if rules.get(path, ("", "allow"))[1] == "allow":
                    rules[path] = row["host"] + path, row["verdict"]
                lengths.add(len(path))
                continue
            fits = [rules[path[:n]] for _, rules, lengths in stack for n in lengths if n <= len(path) and path[:n] in rules]
            rule, verdict = max(fits, key=lambda x: (len(x[0]), x[1] == "block"), default=(None, otherwise))
            out.append({"page_id": row["page_id"], "host": row["host"], "path": path, "rule": rule, "verdict": verdict})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("page_id", pa.int64()), *((c, pa.string()) for c in ("host", "path", "rule", "verdict"))]))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page of ``(page_id, url)``.

    ``rules`` holds ``verdict`` (allow or block), ``host`` and ``path``. A rule fits its host and all
    subdomains where the page's path begins with the rule's; the longest rule wins, and blocks win
    over equal allows. Rules with a null are ignored. Null ids and repeated pages are judged like any other.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), *host_and_path()).withColumn("key", host_key())
    pages = stored(pages.repartitionByRange("key", "path", "page_id").withColumn("part", F.spark_partition_id()), "pages")
    # One row for each partition: small however many pages there are.
    spans = pages.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    rules = rules.select("verdict", "host", "path").dropna().withColumn("key", host_key())
    # A rule's interval ends where its last dot turns into the next character, a slash.
    ends = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    rules = rules.join(F.broadcast(spans), (F.col("key") <= F.col("high")) & (ends > F.col("low")))
    columns = ["part", "key", "verdict", "host", "path", "page_id"]
    rows = (rules.withColumn("page_id", F.lit(None).cast("long")).select(columns)
            .unionByName(pages.withColumn("verdict", F.lit(None).cast("string")).select(columns)))
    return (rows.repartition("part").sortWithinPartitions("part", "key", F.col("verdict").asc_nulls_last())
            .mapInArrow(lambda it: _sweep(it, otherwise), "page_id long, host string, path string, rule string, verdict string"))
