"""Steps that jobs perform beside their results, and plans that must stay lean."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from copurchase.functions.dates import utc_month
from copurchase.functions.items import bag_of
from copurchase.operators.cooccurrence import PAIRS, pair_counts
from copurchase.plans import exports, lineitem, uploads
from copurchase.sources.log_sink import log_line
from pyspark.sql import functions as F
from tests.test_log_store import files_in

ENTRIES = "entry_id long, order_id long, line_no int, item string, loaded_at timestamp"


def test_appended_months_are_utc_and_unwritable_baskets_are_kept(spark, scratch):
    at = datetime(2026, 2, 1, 1, tzinfo=timezone.utc)  # still January in Los Angeles
    rows = [(1, 1, 1, "a", at), (2, 1, 2, "b", at), (2, 1, 2, "b", at), (3, 2, 1, "a|b", at), (4, None, 1, "x", at)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    entries = spark.createDataFrame(rows, ENTRIES)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert str(entries.select(utc_month(F.col("loaded_at"))).first()[0]) == "2026-02-01"
        back = exports.append_order_log_to(spark, entries, f"{scratch}/log").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.basket_id, r["items"]) for r in back] == [("1", ["a", "b"])]
    assert [r["items"] for r in spark.read.parquet(f"{scratch}/log-rejected").collect()] == [["a|b"]]


def test_empty_items_leave_no_trailing_bar(spark):
    row = spark.sql("SELECT 17L AS id, array('', '') AS items").select(log_line(F.col("id"), F.col("items"))).first()
    assert row[0] == "17"


def test_replay_writes_the_store_and_the_rejected_commands(spark, sf001, scratch):
    lines: dict[str, dict[int, str]] = {}
    for r in uploads.apply_log_uploads(spark, sf001, store=f"{scratch}/store").collect():
        lines.setdefault(r["target"].strip("/"), {})[r["line_no"]] = r["value"]
    files = {name: text.decode() for name, text in files_in(f"{scratch}/store").items() if text}
    assert {name: text.removesuffix("\n").split("\n") for name, text in files.items()} == {t: [v[i] for i in sorted(v)] for t, v in lines.items()}
    assert spark.read.parquet(f"{scratch}/store-rejected").filter("reason is null").isEmpty()


def test_bags_are_built_once_and_part_keys_reach_the_scan(spark, sf001):
    bags = spark.sql("SELECT split(value, ',') AS items FROM VALUES ('a,b,a'), ('c') AS t(value)").select(bag_of(F.col("items")).alias("bag"))
    counts = pair_counts(bags, (PAIRS,))
    assert [tuple(r) for r in counts.collect()] == [("a", "b", 4)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert not any("array_distinct" in line for line in plan.splitlines() if "Filter" in line)
    lines = lineitem.lineitem_lines(spark.read.parquet(f"{sf001}/lineitem.parquet"), extra=("l_partkey",)).where(F.col("l_partkey") == lineitem.part_key_of("item42"))
    assert "EqualTo(l_partkey,42)" in lines._jdf.queryExecution().executedPlan().toString()
    assert lineitem.part_key_of("item042") is None and lineitem.part_key_of("x42") is None and lineitem.part_key_of("item") is None
