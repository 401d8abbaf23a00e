"""Text sinks and readers: round trips and line numbering across splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from copurchase.plans.exports import export_order_log_to, read_order_log_baskets
from copurchase.sources.tables import table


def test_export_order_log_law(spark, sf001, scratch):
    entries = table(spark, sf001, "order_entries")
    written = export_order_log_to(spark, entries, f"{scratch}/log", f"{scratch}/bad")
    assert written.where(F.col("value").endswith("|")).count() == 0
    back = read_order_log_baskets(spark, f"{scratch}/log")
    from copurchase.sources.entries import baskets_from_entries

    want = baskets_from_entries(entries).select(F.col("order_id").cast("string").alias("basket_id"), "items")
    want = want.select("basket_id", F.when(F.forall("items", lambda x: x == ""), F.array().cast("array<string>")).otherwise(F.col("items")).alias("items"))
    bad = spark.read.parquet(f"{scratch}/bad").select(F.col("order_id").cast("string").alias("basket_id"))
    want = want.join(bad, "basket_id", "left_anti")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
