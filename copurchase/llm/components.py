"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.sources.storage import new_folder, shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest number that each linked number can reach: node, component.

    Takes columns a and b. Every round, each node hands the smallest of its
    neighbours to the larger ones and to itself, which turns chains into stars
    in a number of rounds near the logarithm of their length. A hub's links are
    counted down to one row for each neighbour, never gathered. The links are
    written to the session's shared folder between rounds."""
    shared_folder(links.sparkSession)
    links = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Large star: neighbours above a node move to its smallest neighbour.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionAll(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()
        # Small star: a node's smaller neighbours and itself move to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
        links = small.filter("a != b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def spanning(pairs: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Of pairs of numbers under ``n``, enough to connect what all of them connect."""
    root, kept = list(range(n)), []
    for a, b in pairs.tolist():
        x, y = a, b
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once to the session's shared folder and read from there."""
    path = new_folder(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
