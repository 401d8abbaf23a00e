"""Recommendations from pair counts: "what goes with this item?".

Counts are ``item_a, item_b, cnt`` with each pair stored once, smaller item
first, so a lookup matches either side. Every ranking breaks ties fully
(``cnt`` descending, then the item columns ascending), which makes results
independent of partitioning.

Per-item top-k uses ``row_number`` over a window partitioned by item; Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so even the
item that pairs with everything sends at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pairs_with(counts: DataFrame, item: str) -> DataFrame:
    """Count rows holding ``item`` on either side (whole-token match)."""
    x = F.lit(item)
    return counts.where((F.col("item_a") == x) | (F.col("item_b") == x))


def rank_top(
    rows: DataFrame, k: int | None, order: Sequence, partition: Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each partition under a total order (all
    rows if ``k`` is None) and number them from 1."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = rows.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def top_related(counts: DataFrame, item: str, k: int = 10, cnt_col: str = "cnt") -> DataFrame:
    """The ``k`` pairs holding ``item`` with the highest count, ties by
    ``item_a`` then ``item_b``: ``rank, item_a, item_b, cnt``. Pairs keep
    their stored orientation; an unseen item gives no rows.

    The filter runs before the sort, and the limit turns the sort into a
    ``TakeOrderedAndProject``: no global sort of the counts."""
    hits = pairs_with(counts, item).select("item_a", "item_b", F.col(cnt_col).alias("cnt"))
    top = hits.orderBy(F.desc("cnt"), "item_a", "item_b").limit(k)
    ranked = rank_top(top, k, [F.desc("cnt"), "item_a", "item_b"])
    return ranked.select("rank", "item_a", "item_b", "cnt")


def both_sides(counts: DataFrame, cnt_col: str = "cnt") -> DataFrame:
    """Each pair row once per item it holds: ``item, other, cnt``."""
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("other"), F.col(cnt_col).alias("cnt")),
                F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("other"), F.col(cnt_col).alias("cnt")),
            )
        )
    )


def top_related_batch(counts: DataFrame, k: int = 10, requests: DataFrame | None = None, cnt_col: str = "cnt") -> DataFrame:
    """Each item's ``k`` best partners: ``item, other, cnt, rank`` (rank 1 =
    highest cnt, ties by ``other``). With ``requests`` (a DataFrame with an
    ``item`` column) only those items are answered. They are joined after the
    ranking, so that each map task sends at most ``k`` rows of an item."""
    ranked = rank_top(both_sides(counts, cnt_col), k, [F.desc("cnt"), "other"], partition=["item"])
    if requests is not None:
        ranked = ranked.join(requests.select("item").distinct(), "item", "left_semi")
    return ranked.select("item", "other", "cnt", "rank")


def related_report(counts_by_method: dict[str, DataFrame], item: str, k: int = 10) -> DataFrame:
    """One item's top ``k`` under several counting methods, side by side:
    ``method, rank, item_a, item_b, cnt``."""
    parts = [
        top_related(c, item, k).select(F.lit(m).alias("method"), "rank", "item_a", "item_b", "cnt")
        for m, c in counts_by_method.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
