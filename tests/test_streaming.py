"""Incremental jobs: restarts, re-offered batches and late lines."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from copurchase.operators import tasks
from copurchase.operators.cooccurrence import PAIRS
from copurchase.sources import storage
from copurchase.streaming import days, state
from copurchase.streaming.counts import ResumableLogCounts, entry_stream_totals, start_entry_count_stream, start_log_count_stream
from copurchase.streaming.state import CountStore

LOG_SCHEMA = "file string, line_no bigint, value string"
ENTRY_SCHEMA = "entry_id bigint, order_id bigint, line_no int, item string, ordered_at timestamp, loaded_at timestamp"


def totals(df):
    return {(r["item_a"], r["item_b"]): r["cnt"] for r in df.collect()}


def test_resumable_counts_each_file_once(spark, scratch):
    log = spark.createDataFrame(
        [("f1", 1, "1|a|b"), ("f1", 2, "2|a|b|c"), ("f2", 1, "3|a|c"), ("f2.resend", 1, "3|a|c")], LOG_SCHEMA
    )
    first = ResumableLogCounts(spark, scratch, PAIRS)
    assert first.process(log.where("file = 'f1'"))
    again = ResumableLogCounts(spark, scratch, PAIRS)
    assert not again.process(log.where("file = 'f1'"))
    assert again.process(log)
    assert totals(again.totals()) == {("a", "b"): 4, ("a", "c"): 6, ("b", "c"): 2}


def _run_stream(spark, source, rows, schema, start):
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{source}-stage/{i}")
        part = [n for n in storage.list_names(spark, f"{source}-stage/{i}") if n.startswith("part-")][0]
        storage.rename(spark, f"{source}-stage/{i}/{part}", f"{source}/c{i:03d}.parquet")
        stream = spark.readStream.schema(schema).parquet(source)
        start(stream).awaitTermination()


def test_log_stream_restarts_without_double_counting(spark, scratch):
    chunks = [[("f1", 1, "1|a|b")], [("f1", 2, "2|a|b|b")], [("f2", 1, "3|b|c")]]
    _run_stream(spark, f"{scratch}/src", chunks, LOG_SCHEMA, lambda s: start_log_count_stream(s, f"{scratch}/state", f"{scratch}/ckpt"))
    assert totals(CountStore(spark, f"{scratch}/state").totals()) == {("a", "b"): 6, ("b", "c"): 2}


def test_log_stream_sums_a_batch_once(spark, scratch, monkeypatch):
    plans, commit = [], CountStore.commit

    def watched(store, version, delta, marks):
        plans.append(delta._jdf.queryExecution().executedPlan().toString())
        commit(store, version, delta, marks)

    monkeypatch.setattr(CountStore, "commit", watched)
    chunks = [[("f1", 1, "1|a|b"), ("f1", 2, "2|a|b|c")]]
    _run_stream(spark, f"{scratch}/src", chunks, LOG_SCHEMA, lambda s: start_log_count_stream(s, f"{scratch}/state", f"{scratch}/ckpt"))
    assert len(plans) == 1 and "Aggregate" not in plans[0]
    assert totals(CountStore(spark, f"{scratch}/state").totals()) == {("a", "b"): 4, ("a", "c"): 2, ("b", "c"): 2}


def test_daily_counts_deal_orders_by_ranges_of_days(spark):
    lines = spark.createDataFrame([(1, 7, "a", 3), (2, 7, "b", 3), (3, 7, "b", 4), (4, 8, "a", 4), (5, 8, "b", 4), (6, 8, "b", 4)], "entry_id long, order_id long, item string, day int")
    counted = days.count_days(lines)
    assert "rangepartitioning(day" in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counted.collect())) == [(3, "a", "b", 2), (4, "a", "b", 4)]


def test_daily_counts_use_as_many_tasks_as_lines_need(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2)
    n = 2 * spark.sparkContext.defaultParallelism + 2
    lines = spark.createDataFrame([(k, item, 3) for k in range(n) for item in "ab"], "order_id long, item string, day int")
    counted = days.count_days(lines)
    assert re.search(rf"rangepartitioning\(day.*, {n}\)", counted._jdf.queryExecution().executedPlan().toString())
    assert [tuple(row) for row in counted.collect()] == [(3, "a", "b", 2 * n)]


def test_entry_stream_revises_counts_for_late_lines(spark, scratch):
    t = dt.datetime(2026, 3, 1, 10)
    day = dt.timedelta(days=1)
    chunks = [
        [(1, 100, 1, "a", t, t), (2, 100, 2, "b", t, t), (2, 100, 2, "b", t, t)],
        [(3, 100, 3, "b", t, t + 2 * day), (4, 200, 1, None, t, t + 2 * day)],
        [(5, 100, 4, "c", t, t + 5 * day), (2, 100, 2, "b", t, t)],
    ]
    _run_stream(spark, f"{scratch}/src", chunks, ENTRY_SCHEMA, lambda s: start_entry_count_stream(s, f"{scratch}/all", f"{scratch}/c1"))
    assert totals(entry_stream_totals(spark, f"{scratch}/all")) == {("a", "b"): 4, ("a", "c"): 2, ("b", "c"): 4}

    _run_stream(
        spark, f"{scratch}/src2", chunks, ENTRY_SCHEMA,
        lambda s: days.start_daily_count_stream(s, f"{scratch}/days", f"{scratch}/c2", lateness_days=2),
    )
    want = {("2026-03-01", "a", "b"): 4}
    assert by_day(days.daily_counts(spark, f"{scratch}/days")) == want
    assert by_day(days.final_counts(spark, f"{scratch}/days")) == want
    assert [r["entry_id"] for r in days.late_lines(spark, f"{scratch}/days").collect()] == [5]


def test_entry_stream_deals_lines_to_as_many_tasks_as_they_need(spark, scratch, monkeypatch):
    plans, commit = [], CountStore.commit

    def watched(store, version, delta, marks):
        plans.append(re.sub(r"#\d+L?", "", delta._jdf.queryExecution().executedPlan().toString()))
        commit(store, version, delta, marks)

    monkeypatch.setattr(CountStore, "commit", watched)
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2)
    t = dt.datetime(2026, 3, 1, 10)
    n = 2 * spark.sparkContext.defaultParallelism + 2
    chunks = [[(2 * k + i, k, i, item, t, t) for k in range(n) for i, item in enumerate(("item42", "x"))]]
    for item in (None, "item42"):
        _run_stream(
            spark, f"{scratch}/src-{item}", chunks, ENTRY_SCHEMA,
            lambda s: start_entry_count_stream(s, f"{scratch}/{item}", f"{scratch}/c-{item}", item=item),
        )
        assert f"hashpartitioning(order_id, {n})" in plans[-1]
        assert totals(entry_stream_totals(spark, f"{scratch}/{item}")) == {("item42", "x"): 2 * n}


def by_day(df):
    return {(str(r["day"]), r["item_a"], r["item_b"]): r["cnt"] for r in df.collect()}


def test_final_days_are_no_longer_read(spark, scratch):
    """An order on each of eight days, its second line loaded two days later."""
    t, day = dt.datetime(2026, 3, 1, 10), dt.timedelta(days=1)
    lines = [(10 * d + k, d, k, item, t + d * day, t + (d + 2 * k) * day) for d in range(8) for k, item in enumerate("ab")]
    lines.sort(key=lambda row: row[5])
    chunks = [lines[i : i + 4] for i in range(0, 16, 4)]
    _run_stream(spark, f"{scratch}/src", chunks, ENTRY_SCHEMA, lambda s: days.start_daily_count_stream(s, f"{scratch}/days", f"{scratch}/c"))
    progress = days.read_progress(spark, f"{scratch}/days")
    assert 0 not in progress.last_days and {r["order_id"] for r in days.open_lines(spark, f"{scratch}/days", progress).collect()} == {7}
    assert by_day(days.final_counts(spark, f"{scratch}/days")) == {(f"2026-03-0{d + 1}", "a", "b"): 2 for d in range(7)}
    assert by_day(days.daily_counts(spark, f"{scratch}/days")) == {(f"2026-03-0{d + 1}", "a", "b"): 2 for d in range(8)}


def test_versions_hold_their_own_batch_and_merge_in_tiers(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "FANOUT", 2)
    store = CountStore(spark, scratch)
    for version in range(1, 8):
        delta = spark.createDataFrame([("a", "b", 1), ("a", f"x{version}", version), ("a", "unchanged", 0)], "item_a string, item_b string, cnt long")
        store.commit(version, delta, spark.createDataFrame([(f"f{version}",)], "mark string"))
    assert store.parts() == [7, 6, 4]
    assert spark.read.parquet(f"{scratch}/v=000000000007").count() == 3
    assert totals(store.totals()) == {("a", "b"): 7} | {("a", f"x{v}"): v for v in range(1, 8)}
    assert sorted(r["mark"] for r in store.marks().collect()) == [f"f{v}" for v in range(1, 8)]
