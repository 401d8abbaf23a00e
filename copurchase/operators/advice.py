"""Advice drawn from the partners of items: further items for whole orders,
and a test of the advice on past orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.operators.cooccurrence import PAIRS, expand_pairs
from copurchase.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from copurchase.operators.recommend import rank_top
from copurchase.sources.storage import stored


def advise_orders(held: DataFrame, partners: DataFrame, k: int = 10, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Up to ``k`` further items for every order: ``order_id, rank, item,
    n_votes, cnt``. ``held`` has one row for each order and distinct item,
    ``partners`` (stored) the best partners of each item: ``item, other, cnt``.

    Every item of an order votes for its partners. The items that the order
    holds go through the same sum with a mark, which strikes them out without a
    second join. Votes are summed by order and candidate before the shuffle."""
    votes = join_lookup(held, partners.select("item", "other", "cnt"), "item", "order_id", limit)
    votes = votes.select("order_id", F.col("other").alias("item"), F.lit(1).alias("vote"), "cnt")
    own = held.select("order_id", "item", F.lit(None).cast("int").alias("vote"), F.lit(0).cast("bigint").alias("cnt"))
    summed = votes.unionByName(own).groupBy("order_id", "item").agg(
        F.count("vote").alias("n_votes"), F.sum("cnt").alias("cnt"), F.count_if(F.col("vote").isNull()).alias("_held")
    )
    ranked = rank_top(summed.where("_held = 0"), k, [F.desc("n_votes"), F.desc("cnt"), "item"], partition=["order_id"])
    return ranked.select("order_id", "rank", "item", "n_votes", "cnt")


def _from_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
    sides = F.array(F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("other")), F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("other")))
    return pairs.select(F.inline(sides), *columns)


def advice_by_month(pairs: DataFrame, months: list[date], k: int = 10) -> DataFrame:
    """Each item's ``k`` best partners as each month found them, from the pairs
    of earlier months only: ``month, item, other, rank``. ``pairs`` holds the
    pairs counted in each month: ``month, item_a, item_b, pairs_cnt``.

    A pair's running total changes only in months that count it. One of the
    ``k`` best of any month was also among the ``k`` best of those that changed
    with it, because the others' totals never fall. So each month hands on ``k``
    rows for each item, which then hold until their pair's next change, and
    pairs are never copied to every later month."""
    by_pair = Window.partitionBy("item_a", "item_b").orderBy("month")
    running = pairs.select("item_a", "item_b", "month", F.sum("pairs_cnt").over(by_pair).alias("cnt"), F.lead("month").over(by_pair).alias("until"))
    changed = rank_top(_from_both_sides(running, "month", "cnt", "until"), k, [F.desc("cnt"), "other"], partition=["month", "item"])
    known = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    holds = F.filter(known, lambda m: (m > F.col("month")) & (F.col("until").isNull() | (m <= F.col("until"))))
    later = changed.select(F.explode(holds).alias("month"), "item", "other", "cnt")
    return rank_top(later, k, [F.desc("cnt"), "other"], partition=["month", "item"]).select("month", "item", "other", "rank")


def monthly_backtest(bags: DataFrame, k: int = 10) -> DataFrame:
    """How often advice from earlier months names items that are bought together
    in a month: ``month, rank, n_prompts, n_hits, hit_rate``. ``bags`` holds
    ``month`` and ``bag`` of every order.

    Every distinct item of an order of two or more asks for advice. Prompts are
    counted by item, and the hits of an item and its partner are the orders of
    the month that hold both, so no order is joined with advice."""
    counted = expand_pairs(bags, ("month",), (PAIRS, "baskets")).groupBy("month", "item_a", "item_b")
    pairs = stored(counted.agg(F.sum("pairs_cnt").alias("pairs_cnt"), F.sum("baskets_cnt").alias("n_orders")), "monthly-pairs")
    months = [r["month"] for r in pairs.select("month").distinct().orderBy("month").collect()]  # one row for each month
    prompts = bags.where(F.size("bag") > 1).select("month", F.explode("bag.item").alias("item")).groupBy("month", "item").agg(F.count("*").alias("n"))
    asked = advice_by_month(pairs, months, k).join(prompts, ["month", "item"])
    asked = asked.withColumns({"item_a": F.least("item", "other"), "item_b": F.greatest("item", "other")})
    judged = asked.join(pairs.select("month", "item_a", "item_b", "n_orders"), ["month", "item_a", "item_b"], "left")
    result = judged.groupBy("month", "rank").agg(F.sum("n").alias("n_prompts"), F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_hits"))
    return result.withColumn("hit_rate", F.col("n_hits") / F.col("n_prompts"))
