"""Column expressions over items and baskets.

A *bag* is the compact form of a basket used by every counting operator:
``array<struct<item: string, m: bigint>>`` holding each distinct item once
with ``m``, the number of times it occurs in the basket, sorted by item in
code-point order (Spark's binary string order, so ``item10 < item2``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAG_TYPE = "array<struct<item:string,m:bigint>>"

# An advisor prompt is accepted when it is "item" followed by ASCII digits
# whose value lies in 0..999, leading zeros allowed: any run of zeros, then
# one to three digits.
ITEM_NAME_PATTERN = r"\Aitem0*[0-9]{1,3}\z"


def bag_of(items: Column) -> Column:
    """Bag of an item array with repeats: distinct items with their counts,
    sorted. Only rows that hold an item more than once count repeats, at a cost
    of (items x distinct items)."""
    distinct = F.sort_array(F.array_distinct(items))
    once = F.transform(distinct, lambda d: F.struct(d.alias("item"), F.lit(1).cast("bigint").alias("m")))
    counted = F.transform(
        distinct,
        lambda d: F.struct(d.alias("item"), F.size(F.filter(items, lambda x: x == d)).cast("bigint").alias("m")),
    )
    return F.when(F.size(distinct) == F.size(items), once).otherwise(counted)


def bag_size(bag: Column) -> Column:
    """Number of item occurrences in a bag (repeats counted)."""
    return F.aggregate(bag, F.lit(0).cast("bigint"), lambda acc, s: acc + s["m"])


def items_of_bag(bag: Column) -> Column:
    """The sorted item array of a bag with repeats restored."""
    return F.flatten(F.transform(bag, lambda s: F.array_repeat(s["item"], s["m"].cast("int"))))


def valid_item_name(item: Column) -> Column:
    """True when the text is a catalogue item name the advisor accepts.

    NULL gives false. Only ASCII digits count, and nothing may surround the
    name, so ``item007`` passes while ``item1000``, `` item42`` and ``Item42``
    do not."""
    return F.coalesce(F.regexp_like(item, F.lit(ITEM_NAME_PATTERN)), F.lit(False))


def item_from_key(prefix: str, key: Column) -> Column:
    """Item name built from a numeric key, e.g. ``'item' || l_partkey``."""
    return F.concat(F.lit(prefix), key.cast("string"))
