"""How strongly items go together: lift of pairs, and rules from frequent item
sets of any size. Baskets are arrays of distinct items, one row each."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.operators.numbering import numbered
from copurchase.sources.storage import stored

#: Baskets searched together for frequent sets. Many enough that a share of
#: them tells frequent sets from chance, few enough for any task.
CHUNK_BASKETS = 50_000

#: Sets that are counted in one pass.
BLOCK_SETS = 500_000


def item_orders(baskets: DataFrame) -> DataFrame:
    """In how many baskets each item is: ``item, n``."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))


def lift(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Pairs (``item_a, item_b, n_orders``) ranked by how much more often they
    share a basket than their items' shares of all baskets suggest:
    ``item_a, item_b, n_orders, expected, lift, rank``.

    Each item joins the pairs with one row, and a pair is one row by then, so
    an item has at most as many rows as it has partners."""
    total, items = baskets.count(), item_orders(baskets)
    both = pairs.join(items.select(F.col("item").alias("item_a"), F.col("n").alias("_a")), "item_a")
    both = both.join(items.select(F.col("item").alias("item_b"), F.col("n").alias("_b")), "item_b")
    expected = F.col("_a") * F.col("_b") / F.lit(float(total))
    scored = both.select("item_a", "item_b", "n_orders", expected.alias("expected"), (F.col("n_orders") / expected).alias("lift"))
    return numbered(scored, [F.desc("lift"), "item_a", "item_b"])


def _presence(table: pa.Table, names: pa.Array) -> np.ndarray:
    """Packed bits: for each named item, which baskets of the table hold it."""
    items = table.column("items").combine_chunks()
    basket = np.repeat(np.arange(len(items)), pc.fill_null(pc.list_value_length(items), 0).to_numpy(zero_copy_only=False))
    item = pc.fill_null(pc.index_in(items.flatten(), names), -1).to_numpy(zero_copy_only=False)
    held = np.zeros((len(names), len(items)), bool)
    held[item[item >= 0], basket[item >= 0]] = True
    return np.packbits(held, axis=1)


def _grow(held: np.ndarray, least: int) -> Iterator[tuple[int, ...]]:
    """All sets of rows of ``held`` that share ``least`` bits. A set grows by
    later items only, and only by those that its own baskets hold often enough."""
    stack = [((), np.full(held.shape[1], 255, np.uint8), np.arange(len(held)))]
    while stack:
        found, baskets, later = stack.pop()
        shared = held[later] & baskets
        often = np.flatnonzero(np.bitwise_count(shared).sum(axis=1, dtype=np.int64) >= least)
        for place in often.tolist():
            grown = (*found, int(later[place]))
            yield grown
            stack.append((grown, shared[place], later[often[often > place]]))


def _shared(held: np.ndarray, sets: list[tuple[int, ...]]) -> np.ndarray:
    """How many bits the rows of each set share. Sets come sorted, so one reuses
    the start that it has in common with the set before it."""
    counts, before, path = np.zeros(len(sets), np.int64), (), [np.full(held.shape[1], 255, np.uint8)]
    for number, own in enumerate(sets):
        same = next((k for k, (a, b) in enumerate(zip(before, own)) if a != b), min(len(before), len(own)))
        del path[same + 1 :]
        for item in own[same:]:
            path.append(path[-1] & held[item])
        counts[number], before = np.bitwise_count(path[-1]).sum(dtype=np.int64), own
    return counts


def _counter(sets: list[tuple[int, ...]], names: pa.Array) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        return pa.table({"set": pa.array(sets, pa.list_(pa.int32())), "n": pa.array(_shared(_presence(table, names), sets))})

    return count


def frequent_sets(baskets: DataFrame, least: int, total: int, chunk: int = CHUNK_BASKETS, block: int = BLOCK_SETS) -> DataFrame:
    """Item sets of any size that at least ``least`` of the ``total`` baskets
    hold: ``items`` (sorted), ``n``.

    Baskets are dealt to chunks of about ``chunk`` by hash. A set that is
    frequent overall has at least its share in some chunk, so growing the sets
    of each chunk in memory finds them all; a second pass counts what was found
    over all baskets. No task's work depends on how often an item occurs.

    Only frequent items reach the session's driver: each takes ``least`` item
    occurrences, so they are few. The sets to count go to the tasks in blocks
    of about ``block``."""
    names = sorted(r["item"] for r in item_orders(baskets).where(F.col("n") >= least).select("item").collect())
    values = pa.array(names, pa.string())
    chunks = baskets.withColumn("_chunk", F.pmod(F.xxhash64("items", F.rand(5)), F.lit(max(1, total // chunk)))).groupBy("_chunk")

    def find(table: pa.Table) -> pa.Table:
        own = -(-least * table.num_rows // total)
        return pa.table({"set": pa.array(list(_grow(_presence(table, values), own)), pa.list_(pa.int32()))})

    found = stored(chunks.applyInArrow(find, "set array<int>").distinct(), "item-sets")
    blocks = found.count() // block + 1
    counted = []
    for number in range(blocks):
        own = found.where(F.pmod(F.xxhash64("set"), F.lit(blocks)) == number)
        count = _counter(sorted(tuple(r["set"]) for r in own.collect()), values)
        counted.append(chunks.applyInArrow(count, "set array<int>, n long").groupBy("set").agg(F.sum("n").alias("n")))
    named = F.transform("set", lambda i: F.get(F.lit(names).cast("array<string>"), i))
    return reduce(DataFrame.unionAll, counted).where(F.col("n") >= least).select(named.alias("items"), "n")


def association_rules(baskets: DataFrame, min_orders: int = 20, min_share: float = 0.005) -> DataFrame:
    """For every frequent set of two or more items and each of its items, how
    well the others predict it: ``antecedent, consequent, n_orders, confidence,
    lift``. A set is frequent if ``min_orders`` baskets and a share of
    ``min_share`` of all baskets hold it. There is no limit on its size.

    Every part of a frequent set is frequent too, so the counts that a rule
    needs are found by joining the sets with themselves."""
    total = baskets.count()
    sets = stored(frequent_sets(baskets, max(min_orders, math.ceil(round(total * min_share, 6))), total), "frequent-sets")
    rules = sets.where(F.size("items") > 1).select("items", F.col("n").alias("n_orders"), F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n_orders")
    rules = rules.join(sets.select(F.col("items").alias("antecedent"), F.col("n").alias("_a")), "antecedent")
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("_c"))
    confidence = F.col("n_orders") / F.col("_a")
    return rules.join(singles, "consequent").select(
        "antecedent", "consequent", "n_orders", confidence.alias("confidence"), (confidence * total / F.col("_c")).alias("lift")
    )
