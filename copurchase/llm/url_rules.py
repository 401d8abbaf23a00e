"""Allow and block rules for addresses, applied by a range join.

A host's labels are written in reverse, so that a host and all its subdomains
form one interval of the sorted keys. Sampled splitters cut the keys into ranges
of about equal size. Each rule goes to the ranges that its interval meets; each
range is sorted and swept once, with the rules of the current host and its
parents on a stack."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.sources.tables import table

#: (host, path, verdict)
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Keys sampled for each range.
SAMPLED = 20

RANGED = ["bucket", "key", "url", "page_id", "host", "path", "verdict"]
ROWS = "bucket int, key string, url boolean, page_id long, host string, path string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a url; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), path


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; no host gives an empty key."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge the urls of sorted ranges. The stack holds, for the current host and
    its parents that have rules, the host's key and its rules by path."""
    bucket: int | None = None
    stack: list[tuple[str, dict[str, tuple[str, str]]]] = []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["bucket"] != bucket:
                bucket, stack = row["bucket"], []
            while stack and not row["key"].startswith(stack[-1][0]):
                stack.pop()
            path = row["path"]
            if not row["url"]:
                if not stack or stack[-1][0] != row["key"]:
                    stack.append((row["key"], {}))
                stack[-1][1].setdefault(path, (row["host"] + path, row["verdict"]))
                continue
            best = (None, default)
            for _, rules in stack:
                for size in {len(p) for p in rules}:
                    rule = rules.get(path[:size])
                    if rule and len(rule[0]) >= len(best[0] or ""):
                        best = rule
            found.append((row["page_id"], row["host"], path, *best))
        columns = list(zip(*found)) or [[]] * 5
        types = (pa.int64(), *[pa.string()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page's url.

    Takes page_id and url, and the rules' host, path and verdict; other columns
    are ignored, whatever their names. A rule fits its host and all subdomains if
    the url's path starts with the rule's; the longest rule (host and path) wins,
    then the one with the longer host. Returns page_id, host, path, rule (null if
    none fits) and verdict, one row for each input row. Null urls and urls without
    ``://`` have no host and get ``default``. Rules with nulls are ignored. An
    empty table of pages gives an empty result. A host's rules are held in memory
    while its urls pass."""
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    urls = urls.select("page_id", "host", "path", host_key(F.col("host")).alias("key"), F.xxhash64("page_id", "path").alias("salt"))
    # The salt parts the urls of a frequent host. The sample has a fixed size for each range.
    sample = urls.select("key", "salt").orderBy(F.xxhash64("page_id", F.lit("sample"))).limit(SAMPLED * parts).collect()
    splitters = sorted((row.key, row.salt) for row in sample)[SAMPLED::SAMPLED]

    def url_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [bisect_right(splitters, at) for at in zip(batch.column("key").to_pylist(), batch.column("salt").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *(batch.column(c) for c in RANGED[1:])], RANGED)

    def rule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, *rest in zip(*(batch.column(c).to_pylist() for c in RANGED[1:])):
                first = bisect_left(splitters, (key,))
                last = bisect_right(splitters, (key + chr(0x10FFFF),))
                rows += [(bucket, key, *rest) for bucket in range(first, last + 1)]
            types = (pa.int32(), pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)], RANGED)

    none = F.lit(None)
    left = urls.select("key", F.lit(True).alias("url"), "page_id", "host", "path", none.cast("string").alias("verdict"), "salt")
    host = F.translate("host", UPPER, UPPER.lower())
    right = rules.select(host.alias("host"), "path", "verdict").dropna()
    # Of rules for the same place, the first by verdict holds: allow before block.
    right = right.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    right = right.select(host_key(F.col("host")).alias("key"), F.lit(False).alias("url"), none.cast("long").alias("page_id"), "host", "path", "verdict")
    both = left.mapInArrow(url_ranges, ROWS).unionByName(right.mapInArrow(rule_ranges, ROWS))
    ordered = both.repartition(parts, "bucket").sortWithinPartitions("bucket", "key", "url")
    return ordered.mapInArrow(lambda batches: sweep(batches, default), "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be crawled under the crawl rules?"""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages"), rules)
