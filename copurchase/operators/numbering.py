"""Numbering rows in one global order without a task that holds them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copurchase.sources.storage import stored

# monotonically_increasing_id() puts the partition above this many bits and
# the row's place in the partition below them.
PLACE_BITS = 33


def sliced(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The rows in range partitions of the given order, with ``_at``, a number
    that grows with the order. Its bits above :data:`PLACE_BITS` name the row's
    slice, which is never more than one partition.

    The rows are written to the session's shared folder once, so a lost executor
    can't change the slices between steps. Rows that tie in the whole order
    share a slice; end the order with a random column if very many may tie."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")


def slice_of(at: str) -> Column:
    return F.shiftright(at, PLACE_BITS)


def numbered(rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add ``name``: each row's number from 1 in the given order, over all rows
    or anew for each value of the ``within`` columns.

    A row's number is its place in its slice plus the rows of its group in
    earlier slices, which come from a small table of one row for each group and
    slice. No task sees more than its own slice."""
    ranged, groups = sliced(rows, [*within, *order]), [f"_g{i}" for i in range(len(within))]
    # A struct of one column joins null groups, too.
    keyed = ranged.select("*", *[F.struct(F.col(c)).alias(g) for c, g in zip(within, groups)], slice_of("_at").alias("_slice"))
    sizes = keyed.groupBy(*groups, "_slice").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_slice", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col("_at") - F.col("_first") + F.col("_offset") + 1
    return keyed.join(offsets, [*groups, "_slice"]).select(*rows.columns, place.alias(name))
