"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest table that is sent whole to every task.
MAX_BROADCAST_ROWS = 2_000_000

#: Tasks that share the rows of one key when the other table is too large to send.
SHARES = 32


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread: str, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner join of ``rows`` with a ``lookup`` of few rows for each key.

    The lookup is counted first, so it should be a stored table. Up to ``limit``
    rows it is broadcast. Beyond that each of its rows is copied to
    :data:`SHARES` shares of its key, and ``rows`` are dealt to the shares by a
    hash of the column ``spread``: no task gets all rows of a frequent key."""
    if lookup.count() <= limit:
        return rows.join(F.broadcast(lookup), key)
    copies = lookup.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = rows.withColumn("_share", F.pmod(F.hash(spread), F.lit(SHARES)))
    return dealt.join(copies, [key, "_share"]).drop("_share")
