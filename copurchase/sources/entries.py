"""Baskets from order-line rows.

Order-line tables deliver one row per line of an order. Deliveries can repeat
(the same ``entry_id`` sent again), an item can sit on several lines of one
order, and ``order_id`` or ``item`` can be NULL.

Assembly is written to stay balanced when one order, one item or one group of
redelivered copies holds a large share of the rows:

1. ``distinct()``: copies of an entry are equal in all columns and collapse by
   hashing before the shuffle;
2. ``groupBy(order_id, item).count()``: multiplicities, again with a
   map-side partial count, so a hot (order, item) key shrinks to one row per
   map task;
3. ``groupBy(order_id)`` gathers at most one row per distinct item of an
   order, never the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copurchase.functions.items import item_from_key, items_of_bag


def delivered_entries(entries: DataFrame) -> DataFrame:
    """One row per delivered entry with a usable order and item."""
    return (
        entries.select("entry_id", "order_id", "item")
        .where(F.col("order_id").isNotNull() & F.col("item").isNotNull())
        .distinct()
    )


def item_multiplicities(lines: DataFrame, basket_col: str, item_col: str = "item") -> DataFrame:
    """``(basket, item, m)``: how often each item occurs in each basket."""
    return lines.groupBy(basket_col, item_col).agg(F.count("*").cast("bigint").alias("m"))


def bags_from_multiplicities(mult: DataFrame, basket_col: str, item_col: str = "item") -> DataFrame:
    """One row per basket: ``basket, bag`` with the bag sorted by item."""
    return mult.groupBy(basket_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(item_col).alias("item"), F.col("m")))).alias("bag")
    )


def entry_bags(entries: DataFrame) -> DataFrame:
    """Bags of the order-line table: ``order_id, bag``."""
    return bags_from_multiplicities(item_multiplicities(delivered_entries(entries), "order_id"), "order_id")


def baskets_from_entries(entries: DataFrame) -> DataFrame:
    """One basket per order: ``order_id, items, n_items``; items sorted by
    code point with repeats kept (an item on two entries appears twice)."""
    bags = entry_bags(entries)
    return bags.select(
        "order_id",
        items_of_bag(F.col("bag")).alias("items"),
        F.aggregate("bag", F.lit(0).cast("bigint"), lambda acc, s: acc + s["m"]).alias("n_items"),
    )


def part_key_of(item: str, prefix: str = "item") -> int | None:
    """The part key whose item name is ``item``, if there is one."""
    digits = item.removeprefix(prefix)
    plain = item.startswith(prefix) and digits.isascii() and digits.isdigit() and digits == str(int(digits))
    return int(digits) if plain else None


def lineitem_lines(lineitem: DataFrame, prefix: str = "item", extra: tuple[str, ...] = ()) -> DataFrame:
    """``basket, item`` rows of a TPC-H style ``lineitem`` table: the order key
    is the basket and ``prefix || l_partkey`` the item. Rows with a NULL part
    key are ignored; every other row is one occurrence."""
    return lineitem.where(F.col("l_partkey").isNotNull()).select(
        F.col("l_orderkey").alias("basket_id"), item_from_key(prefix, F.col("l_partkey")).alias("item"), *extra
    )


def lineitem_bags(lineitem: DataFrame, prefix: str = "item") -> DataFrame:
    """Bags of a ``lineitem`` table: ``basket_id, bag``."""
    return bags_from_multiplicities(item_multiplicities(lineitem_lines(lineitem, prefix), "basket_id"), "basket_id")


def repeated_item_baskets(mult: DataFrame, basket_col: str) -> DataFrame:
    """Baskets in which some item occurs more than once: ``basket,
    n_items, n_distinct``, from the multiplicity table alone (no arrays)."""
    return (
        mult.groupBy(basket_col)
        .agg(F.sum("m").cast("bigint").alias("n_items"), F.count("*").cast("bigint").alias("n_distinct"))
        .where(F.col("n_items") > F.col("n_distinct"))
    )


# Largest number of basket ids broadcast when restricting lines to the
# baskets that hold one item; beyond it the restriction is a shuffle join.
MAX_BROADCAST_BASKETS = 5_000_000


def lines_of_baskets_holding(
    lines: DataFrame, basket_col: str, item: str, item_col: str = "item", matches: Column | None = None
) -> DataFrame:
    """The rows of ``lines`` whose basket holds ``item`` somewhere. ``matches``
    may state the same on a stored column, which a scan can filter by.

    Only those baskets are assembled afterwards, which turns a one-item
    lookup from a pass over every basket into a pass over the baskets that
    matter. The basket ids are checkpointed and counted; they are broadcast
    to the scan when at most :data:`MAX_BROADCAST_BASKETS`, else joined with
    a shuffle (the hot item can sit in most baskets)."""
    holding = (
        lines.where((F.col(item_col) == F.lit(item) if matches is None else matches) & F.col(basket_col).isNotNull())
        .select(basket_col)
        .distinct()
        .checkpoint()
    )
    if holding.count() <= MAX_BROADCAST_BASKETS:
        holding = F.broadcast(holding)
    return lines.join(holding, basket_col, "left_semi")
