"""Physical-plan checks: the work stays in the JVM, filters and column
pruning reach the scan, and pair counting shuffles once after the bags."""

from __future__ import annotations

from copurchase.operators.cooccurrence import PAIRS, pair_counts
from copurchase.operators.recommend import top_related_batch
from copurchase.plans import entries, lineitem


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf001):
    for df in [entries.entry_pair_counts(spark, sf001), entries.item_neighbour_maps(spark, sf001), lineitem.lineitem_top_related(spark, sf001)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_scan_reads_two_columns_and_pushes_filter(spark, sf001):
    text = lineitem.lineitem_top_related(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in text
    assert "IsNotNull(l_partkey)" in text


def test_one_exchange_from_bags_to_counts(spark, sf001):
    from copurchase.sources.entries import lineitem_bags
    from copurchase.sources.tables import table

    bags = lineitem_bags(table(spark, sf001, "lineitem")).cache()
    bags.count()
    counts = pair_counts(bags, (PAIRS,))
    above_bags = plan(counts).split("InMemoryTableScan")[0]
    assert above_bags.count("Exchange hashpartitioning") == 1
    text = above_bags
    assert "partial_sum" in text
    bags.unpersist()


def test_top_k_per_item_limits_before_the_shuffle(spark, sf001):
    counts = entries.entry_pair_counts(spark, sf001)
    df = top_related_batch(counts, 10)
    df._jdf.queryExecution().optimizedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_single_item_lookup_has_no_global_sort(spark, sf001):
    text = plan(entries.top_related(spark, sf001))
    assert "TakeOrderedAndProject" in text
