"""Co-occurrence counting over bags.

Input everywhere is a DataFrame with some key columns and a ``bag`` column
(see :mod:`copurchase.functions.items`): the distinct items of one basket,
sorted, each with its multiplicity ``m``.

Two counting rules are supported; for items ``a < b`` that share a basket the
basket adds

* **Pairs**: ``2 * m_a * m_b`` (every ordered pair of positions, both orders
  folded onto one key);
* **Stripes**: ``m_b`` (repeats of the smaller item are skipped, repeats of
  the greater item are counted).

Expansion is ``posexplode`` over the bag followed by ``explode`` of the tail
``slice`` after each position: the upper triangle of the basket's item
matrix is streamed row by row without building the pair list as an array, and
no shuffle is needed until the pair aggregate. That aggregate is a
``HashAggregate`` with a map-side partial step, so the only exchange carries
at most one row per pair and map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS = "pairs"
STRIPES = "stripes"

#: What the Pairs rule adds when a basket changes. Each ``m`` of such a bag is a
#: struct: how often the basket holds the item ``now`` and how often it ``was`` held.
PAIRS_CHANGE = "pairs_change"


def _weight(rule: str, m_a: Column, m_b: Column) -> Column:
    if rule == PAIRS:
        return (F.lit(2) * m_a * m_b).cast("bigint")
    if rule == STRIPES:
        return m_b.cast("bigint")
    if rule == PAIRS_CHANGE:
        return _weight(PAIRS, m_a["now"], m_b["now"]) - _weight(PAIRS, m_a["was"], m_b["was"])
    if rule == "baskets":
        return F.lit(1).cast("bigint")
    raise ValueError(f"unknown counting rule {rule!r}")


def multi_item(bags: DataFrame, min_items: int = 2, bag_col: str = "bag") -> DataFrame:
    """Keep baskets holding at least ``min_items`` item occurrences (repeats
    count, as the counting jobs' guard does)."""
    size = F.aggregate(F.col(bag_col), F.lit(0).cast("bigint"), lambda acc, s: acc + s["m"])
    return bags.where(size >= min_items)


def _upper_triangle(bags: DataFrame, keys: Sequence[str], bag_col: str) -> DataFrame:
    """One row per basket and ordered item pair ``a < b``: keys, ``item_a``,
    ``m_a`` and the bag entry ``b``."""
    left = bags.select(*keys, F.col(bag_col).alias("_bag"))
    # The outer form keeps Spark from adding a filter on the bag, which would
    # be pushed below its projection and build every bag again.
    left = left.select(*keys, "_bag", F.posexplode_outer("_bag").alias("_pos", "a"))
    tail = F.slice("_bag", F.col("_pos") + 2, F.size("_bag"))
    return left.select(*keys, F.col("a.item").alias("item_a"), F.col("a.m").alias("m_a"), F.explode(tail).alias("b"))


def expand_pairs(
    bags: DataFrame,
    keys: Sequence[str] = (),
    rules: Sequence[str] = (PAIRS,),
    bag_col: str = "bag",
) -> DataFrame:
    """One weighted row per basket and pair of different items: keys,
    ``item_a``, ``item_b`` and one weight column per rule (``cnt`` when a
    single rule is asked for, else ``<rule>_cnt``). No aggregation."""
    tri = _upper_triangle(bags, list(keys), bag_col)
    names = ["cnt"] if len(rules) == 1 else [f"{r}_cnt" for r in rules]
    weights = [_weight(r, F.col("m_a"), F.col("b.m")).alias(n) for r, n in zip(rules, names)]
    return tri.select(*keys, "item_a", F.col("b.item").alias("item_b"), *weights)


def sum_by(rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = ("cnt",)) -> DataFrame:
    """Sum ``value_cols`` by ``keys`` where each task meets very many different
    keys. They are grouped as one struct: for separate columns, Spark looks each
    row up in a small first hash table too, which so many keys overflow."""
    sums = rows.groupBy(F.struct(*keys).alias("_key")).agg(*[F.sum(c).cast("bigint").alias(c) for c in value_cols])
    return sums.select(*[F.col("_key")[k].alias(k) for k in keys], *value_cols)


def sum_pair_counts(counts: DataFrame, value_cols: Sequence[str] = ("cnt",)) -> DataFrame:
    """Sum counts by pair. Also merges partial counts of separate batches."""
    return counts.groupBy("item_a", "item_b").agg(*[F.sum(c).cast("bigint").alias(c) for c in value_cols])


def pair_counts(bags: DataFrame, rules: Sequence[str] = (PAIRS,), bag_col: str = "bag") -> DataFrame:
    """Co-occurrence counts under one or more rules, computed in one pass:
    ``item_a, item_b, cnt`` (or ``<rule>_cnt`` per rule)."""
    expanded = expand_pairs(bags, (), rules, bag_col)
    cols = ["cnt"] if len(rules) == 1 else [f"{r}_cnt" for r in rules]
    return sum_by(expanded, ["item_a", "item_b"], cols)


def basket_stripes(bags: DataFrame, keys: Sequence[str], bag_col: str = "bag") -> DataFrame:
    """One row per basket and distinct item ``a``: keys, ``item``, ``stripe``,
    the map from every greater item ``b`` of the basket to ``m_b``. The
    greatest item gets an empty map."""
    b = bags.select(*keys, F.col(bag_col).alias("_bag"))
    b = b.select(*keys, "_bag", F.posexplode("_bag").alias("_pos", "a"))
    tail = F.slice("_bag", F.col("_pos") + 2, F.size("_bag"))
    stripe = F.map_from_entries(F.transform(tail, lambda s: F.struct(s["item"], s["m"].cast("bigint"))))
    return b.select(*keys, F.col("a.item").alias("item"), stripe.alias("stripe"))


def merge_stripes(stripe_entries: DataFrame) -> DataFrame:
    """Neighbour maps from stripe entries ``(item_a, item_b, cnt)``.

    Entries are summed per pair first (a partial aggregate that never holds a
    whole matrix row) and only then gathered into one map per item, so the
    largest state is one item's distinct neighbours. Items whose merged map
    is empty give no row."""
    summed = sum_pair_counts(stripe_entries)
    return summed.groupBy(F.col("item_a").alias("item")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("item_b", "cnt")))).alias("stripe"),
        F.count("*").cast("bigint").alias("n_neighbours"),
        F.sum("cnt").cast("bigint").alias("total"),
    )


def stripe_entries(stripes: DataFrame) -> DataFrame:
    """Explode stripes (``item``, ``stripe``) to ``(item_a, item_b, cnt)``."""
    return stripes.select(F.col("item").alias("item_a"), F.explode("stripe").alias("item_b", "cnt"))


def flatten_stripes(maps: DataFrame) -> DataFrame:
    """One pair-count row per neighbour-map entry; empty maps give none."""
    return stripe_entries(maps).select("item_a", "item_b", F.col("cnt").cast("bigint").alias("cnt"))


def neighbour_maps(bags: DataFrame) -> DataFrame:
    """Neighbour maps straight from bags: the Stripes weights of
    :func:`expand_pairs`, summed per pair, then gathered per item. Equal to
    ``merge_stripes(stripe_entries(basket_stripes(bags)))`` without building
    per-basket maps."""
    return merge_stripes(expand_pairs(bags, (), (STRIPES,)))


def pairs_holding(bags: DataFrame, item: str, rules: Sequence[str] = (PAIRS,), bag_col: str = "bag") -> DataFrame:
    """Pair counts restricted to pairs holding ``item``, computed from the
    baskets that contain it: linear in basket size instead of quadratic."""
    x = F.lit(item)
    holding = bags.where(F.exists(bag_col, lambda s: s["item"] == x))
    mine = F.filter(bag_col, lambda s: s["item"] == x)[0]
    e = holding.select(mine.alias("_x"), F.explode(F.filter(bag_col, lambda s: s["item"] != x)).alias("_y"))
    a = F.when(F.col("_x.item") < F.col("_y.item"), F.col("_x")).otherwise(F.col("_y"))
    b = F.when(F.col("_x.item") < F.col("_y.item"), F.col("_y")).otherwise(F.col("_x"))
    e = e.select(a.alias("a"), b.alias("b"))
    names = ["cnt"] if len(rules) == 1 else [f"{r}_cnt" for r in rules]
    expanded = e.select(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        *[_weight(r, F.col("a.m"), F.col("b.m")).alias(n) for r, n in zip(rules, names)],
    )
    return sum_pair_counts(expanded, names)
