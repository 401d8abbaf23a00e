"""A tree of the strongest links between items.

Every group of items, at first each item alone, picks its strongest link to
another group, and groups that are linked become one. After each step at most
half of the groups are left, so a few dozen steps do for any catalogue. All of
them are joins and aggregates; no task holds the tree or the links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.sources.storage import stored


def group_names(links: DataFrame) -> DataFrame:
    """``group, name``: one name for all groups that ``links`` (``group, other``,
    one row for each group) join. Only two groups that picked the same link can
    form a circle; the lesser of them names its tree."""
    back = links.select(F.col("group").alias("other"), F.col("other").alias("back"))
    top = (F.col("back") == F.col("group")) & (F.col("group") < F.col("other"))
    names = stored(links.join(back, "other").select("group", F.when(top, F.col("group")).otherwise(F.col("other")).alias("name")), "names")
    while True:
        above = names.select(F.col("group").alias("name"), F.col("name").alias("above"))
        names = stored(names.join(above, "name").select("group", F.col("above").alias("name"), (F.col("above") != F.col("name")).alias("moved")), "names")
        if names.where("moved").isEmpty():
            return names.select("group", "name")
        names = names.select("group", "name")


def strongest_tree(pairs: DataFrame) -> DataFrame:
    """Of ``pairs`` (``item_a, item_b, n_orders, strength``, each pair once), those
    whose items aren't connected by stronger ones, directly or in a chain. Equal
    strengths are taken in the order of ``item_a``, then ``item_b``.

    So k items that are connected at all keep k - 1 pairs. No pairs give none."""
    link = F.struct((-F.col("strength")).alias("weakness"), "item_a", "item_b", "n_orders")
    links = stored(pairs.select(F.col("item_a").alias("a"), F.col("item_b").alias("b"), link.alias("link")), "links")
    kept = [links.select("link").limit(0)]
    while not links.isEmpty():
        ends = [F.struct(F.col(x).alias("group"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
        best = links.select("link", F.inline(F.array(*ends))).groupBy("group").agg(F.min(F.struct("link", "other")).alias("best"))
        best = stored(best.select("group", "best.link", "best.other"), "strongest-links")
        kept.append(best.select("link"))
        names = group_names(best.select("group", "other"))
        for end in "ab":
            links = links.join(names.select(F.col("group").alias(end), F.col("name").alias(f"new_{end}")), end)
        merged = links.where("new_a != new_b").groupBy(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        links = stored(merged.agg(F.min("link").alias("link")), "links")
    tree = reduce(DataFrame.unionAll, kept).distinct().select("link.*")
    return tree.select("item_a", "item_b", "n_orders", (-F.col("weakness")).alias("strength"))
