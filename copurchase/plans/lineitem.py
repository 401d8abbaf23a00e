"""Jobs over a TPC-H style ``lineitem`` table: the order key is the basket
and ``'item' || l_partkey`` the item; every row is one occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.functions.items import item_from_key
from copurchase.operators.cooccurrence import PAIRS, STRIPES, pair_counts, pairs_holding
from copurchase.operators.numbering import numbered
from copurchase.operators.recommend import rank_top, related_report, top_related, top_related_batch
from copurchase.sources.entries import (
    bags_from_multiplicities,
    item_multiplicities,
    lineitem_bags,
    lineitem_lines,
    lines_of_baskets_holding,
    part_key_of,
    repeated_item_baskets,
)
from copurchase.sources.storage import shared_folder, stored
from copurchase.sources.tables import table

FLAGSHIP_ITEM = "item42"
TOP_K = 10


def _bags_holding(spark: SparkSession, tables_dir: str, item: str) -> DataFrame:
    shared_folder(spark)
    key = part_key_of(item)
    matches = F.lit(False) if key is None else F.col("l_partkey") == key
    lines = lineitem_lines(table(spark, tables_dir, "lineitem"), extra=("l_partkey",))
    lines = lines_of_baskets_holding(lines, "basket_id", item, matches=matches)
    return bags_from_multiplicities(item_multiplicities(lines, "basket_id"), "basket_id")


def lineitem_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both counting rules over all lineitem baskets, in one pass:
    ``item_a, item_b, pairs_cnt, stripes_cnt``."""
    bags = lineitem_bags(table(spark, tables_dir, "lineitem"))
    return pair_counts(bags, (PAIRS, STRIPES))


def lineitem_top_related(spark: SparkSession, tables_dir: str, item: str = FLAGSHIP_ITEM, k: int = TOP_K) -> DataFrame:
    """The ``k`` pairs holding ``item`` with the highest Pairs count. Only
    baskets holding the item are expanded, and only their pairs with it."""
    return top_related(pairs_holding(_bags_holding(spark, tables_dir, item), item, (PAIRS,)), item, k)


def lineitem_top_related_batch(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Each catalogue part's ``k`` most frequent partners by Pairs count."""
    bags = lineitem_bags(table(spark, tables_dir, "lineitem"))
    requests = table(spark, tables_dir, "part").select(item_from_key("item", F.col("p_partkey")).alias("item"))
    return top_related_batch(pair_counts(bags, (PAIRS,)), k, requests)


def lineitem_duplicate_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which one part occurs on more than one row."""
    mult = item_multiplicities(lineitem_lines(table(spark, tables_dir, "lineitem")), "basket_id")
    return repeated_item_baskets(mult, "basket_id")


def lineitem_related_report(spark: SparkSession, tables_dir: str, item: str = FLAGSHIP_ITEM, k: int = TOP_K) -> DataFrame:
    """One item's top ``k`` under both counting rules, side by side."""
    both = pairs_holding(_bags_holding(spark, tables_dir, item), item, (PAIRS, STRIPES))
    return related_report(
        {
            "pairs": both.select("item_a", "item_b", F.col("pairs_cnt").alias("cnt")),
            "stripes": both.select("item_a", "item_b", F.col("stripes_cnt").alias("cnt")),
        },
        item,
        k,
    )


def next_order_advice(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """For every part, the ``k`` others that customers most often buy in the
    order after one that holds it: ``item, rank, other, cnt``.

    A customer's orders are numbered over range partitions, so one who places
    very many of them doesn't fill a task. Pairs are counted by part key, which
    takes half the memory of two names; only their counts get names."""
    lines = table(spark, tables_dir, "lineitem").select(F.col("l_orderkey").alias("basket_id"), F.col("l_partkey").alias("part"))
    items = stored(lines.dropna().distinct(), "order-items")
    orders = table(spark, tables_dir, "orders").select(F.col("o_orderkey").alias("basket_id"), "o_custkey", "o_orderdate")
    orders = orders.dropna().distinct().join(items, "basket_id", "left_semi")
    placed = numbered(orders, ["o_orderdate", "basket_id"], within=["o_custkey"], name="place")
    after = placed.select("o_custkey", (F.col("place") - 1).alias("place"), F.col("basket_id").alias("next_id"))
    follows = placed.join(after, ["o_custkey", "place"]).select("basket_id", "next_id")
    bought = follows.join(items, "basket_id").join(items.select(F.col("basket_id").alias("next_id"), F.col("part").alias("next_part")), "next_id")
    counts = bought.where("part != next_part").groupBy("part", "next_part").agg(F.count("*").alias("cnt"))
    counts = counts.select(item_from_key("item", F.col("part")).alias("item"), item_from_key("item", F.col("next_part")).alias("other"), "cnt")
    return rank_top(counts, k, [F.desc("cnt"), "other"], partition=["item"]).select("item", "rank", "other", "cnt")


# Check SQL (DuckDB): a relational self-join on the order key.
LINEITEM_MULTIPLICITIES_SQL = """
SELECT l_orderkey AS basket_id, 'item' || CAST(l_partkey AS VARCHAR) AS item, count(*) AS m
FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY 1, 2
"""
LINEITEM_PAIR_COUNTS_SQL = f"""
WITH m AS ({LINEITEM_MULTIPLICITIES_SQL})
SELECT a.item AS item_a, b.item AS item_b,
       CAST(sum(2 * a.m * b.m) AS BIGINT) AS pairs_cnt, CAST(sum(b.m) AS BIGINT) AS stripes_cnt
FROM m a JOIN m b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY 1, 2
"""
LINEITEM_TOP_RELATED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pairs_cnt DESC, item_a, item_b) AS BIGINT) AS rank,
       item_a, item_b, pairs_cnt AS cnt
FROM ({LINEITEM_PAIR_COUNTS_SQL}) WHERE item_a = 'item42' OR item_b = 'item42'
ORDER BY pairs_cnt DESC, item_a, item_b LIMIT 10
"""
LINEITEM_RELATED_REPORT_SQL = f"""
SELECT * FROM (
  SELECT method, CAST(row_number() OVER (PARTITION BY method ORDER BY cnt DESC, item_a, item_b) AS BIGINT) AS rank,
         item_a, item_b, cnt
  FROM (SELECT 'pairs' AS method, item_a, item_b, pairs_cnt AS cnt FROM ({LINEITEM_PAIR_COUNTS_SQL})
        UNION ALL SELECT 'stripes', item_a, item_b, stripes_cnt FROM ({LINEITEM_PAIR_COUNTS_SQL}))
  WHERE item_a = 'item42' OR item_b = 'item42'
) WHERE rank <= 10
"""
LINEITEM_TOP_RELATED_BATCH_SQL = f"""
SELECT item, other, cnt, rank FROM (
  SELECT item, other, cnt, CAST(row_number() OVER (PARTITION BY item ORDER BY cnt DESC, other) AS BIGINT) AS rank
  FROM (SELECT item_a AS item, item_b AS other, pairs_cnt AS cnt FROM ({LINEITEM_PAIR_COUNTS_SQL})
        UNION ALL SELECT item_b, item_a, pairs_cnt FROM ({LINEITEM_PAIR_COUNTS_SQL}))
) WHERE rank <= 10 AND item IN (SELECT 'item' || CAST(p_partkey AS VARCHAR) FROM part)
"""
LINEITEM_DUPLICATE_BASKETS_SQL = f"""
SELECT basket_id, CAST(sum(m) AS BIGINT) AS n_items, CAST(count(*) AS BIGINT) AS n_distinct
FROM ({LINEITEM_MULTIPLICITIES_SQL}) GROUP BY basket_id HAVING sum(m) > count(*)
"""
NEXT_ORDER_ADVICE_SQL = f"""
WITH m AS ({LINEITEM_MULTIPLICITIES_SQL}),
placed AS (
  SELECT o_orderkey AS basket_id, lead(o_orderkey) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS next_id
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_orderkey IN (SELECT basket_id FROM m)
)
SELECT a.item, row_number() OVER (PARTITION BY a.item ORDER BY count(*) DESC, b.item) AS rank, b.item AS other, count(*) AS cnt
FROM placed JOIN m a USING (basket_id) JOIN m b ON b.basket_id = next_id WHERE a.item <> b.item
GROUP BY a.item, b.item QUALIFY rank <= 10
"""
