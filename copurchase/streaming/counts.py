"""Incremental and streaming co-occurrence counts.

* :class:`ResumableLogCounts` folds batches of whole order-log files into
  running totals; a file is counted once however often it is offered.
* :func:`start_log_count_stream` does the same for a Structured Streaming
  source of order-log rows.
* :func:`start_entry_count_stream` keeps counts over order lines that
  arrive over days: each order's lines seen so far are kept as state, and a
  late line replaces its order's old contribution by the new one.

All of them publish through :class:`~copurchase.streaming.state.CountStore`,
whose versions commit counts and progress together. Streaming batches are
idempotent by batch id: a batch the engine replays after a restart finds its
version already committed and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from copurchase.operators.cooccurrence import PAIRS, PAIRS_CHANGE, expand_pairs, pairs_holding
from copurchase.operators.joins import MAX_BROADCAST_ROWS
from copurchase.operators.tasks import tasks_for
from copurchase.sources import storage
from copurchase.sources.entries import bags_from_multiplicities, lines_of_baskets_holding
from copurchase.sources.order_log import log_bags
from copurchase.streaming.state import CountStore


class ResumableLogCounts:
    """Running counts over order-log files under one counting rule.

    ``state_folder`` holds the versions; a new instance on the same folder
    resumes where the last committed batch left off."""

    def __init__(self, spark: SparkSession, state_folder: str, rule: str = PAIRS):
        self.spark = spark
        self.rule = rule
        self.store = CountStore(spark, state_folder)

    def process(self, batch: DataFrame) -> bool:
        """Count the files of ``batch`` (order-log rows ``file, line_no,
        value`` holding whole files) not counted before; add their counts
        and record the files in one commit. Returns False when every file
        was already counted."""
        counted = self.store.marks().select(F.col("mark").alias("file"))
        fresh = batch.join(counted, "file", "left_anti")
        new_files = fresh.select("file").distinct()
        if new_files.isEmpty():
            return False
        delta = expand_pairs(log_bags(fresh, "line_no"), (), (self.rule,))
        self.store.commit((self.store.latest() or 0) + 1, delta, new_files.select(F.col("file").alias("mark")))
        return True

    def totals(self) -> DataFrame:
        return self.store.totals()


def _commit_batch(store: CountStore, batch_id: int, delta: DataFrame) -> None:
    store.commit(batch_id + 1, delta, store.spark.range(1).select(F.lit(str(batch_id)).alias("mark")))


def start_log_count_stream(
    rows: DataFrame, state_folder: str, checkpoint: str, rule: str = PAIRS, trigger_once: bool = True
) -> StreamingQuery:
    """Keep counts of a streaming DataFrame of order-log rows (``file,
    line_no, value``) up to date in ``state_folder``. Every line is its own
    basket, so a batch's counts only add to the totals."""
    spark = rows.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        store = CountStore(spark, state_folder)
        if (store.latest() or 0) <= batch_id:
            _commit_batch(store, batch_id, expand_pairs(log_bags(batch, "line_no"), (), (rule,)))

    writer = rows.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def unseen_entries(lines: DataFrame, seen: DataFrame, tasks: int) -> DataFrame:
    """The ``lines`` whose ``entry_id`` is not in ``seen``, each entry once."""
    once = lines.repartition(tasks, "entry_id").dropDuplicates(["entry_id"])
    return once.join(seen.select("entry_id").repartition(tasks, "entry_id"), "entry_id", "left_anti")


def _entry_delta(seen: DataFrame, fresh: DataFrame, item: str | None) -> DataFrame:
    """Change of the Pairs counts when ``fresh`` lines join the orders of ``seen``.

    Both are gathered once, into bags that say how often an order holds an item
    now and how often it did before. Orders without a fresh line change nothing;
    their lines are left out early if the fresh ones are few enough to be sent to
    every task. With ``item`` only the orders holding it are gathered. Pairs may
    repeat in the result."""
    tasks = tasks_for(seen, fresh)
    if item is None and fresh.count() <= MAX_BROADCAST_ROWS:
        seen = seen.join(F.broadcast(fresh.select("order_id").distinct()), "order_id", "left_semi")
    lines = seen.select("order_id", "item", F.lit(1).alias("was")).unionByName(fresh.select("order_id", "item", F.lit(0).alias("was")))
    if item is not None:
        lines = lines_of_baskets_holding(lines, "order_id", item)
    times = F.struct(F.count("*").alias("now"), F.sum("was").alias("was"))
    held = lines.repartition(tasks, "order_id").groupBy("order_id", "item").agg(times.alias("m"))
    bags = bags_from_multiplicities(held, "order_id").where(F.exists("bag", lambda s: s["m"]["now"] > s["m"]["was"]))
    changes = expand_pairs(bags, (), (PAIRS_CHANGE,)) if item is None else pairs_holding(bags, item, (PAIRS_CHANGE,))
    return changes.where(F.col("cnt") != 0)


def start_entry_count_stream(
    rows: DataFrame, state_folder: str, checkpoint: str, item: str | None = None, trigger_once: bool = True
) -> StreamingQuery:
    """Keep Pairs counts of a stream of order lines (``entry_id, order_id,
    item``) in ``state_folder``, however late a line comes.

    Each batch drops unusable rows and entries already seen, stores its new
    lines under ``<state>/entries/batch=<id>`` and commits the change of its
    orders' contributions, so a late line revises the counts it affects.
    With ``item`` only pairs holding that item are kept."""
    spark = rows.sparkSession
    root = f"{state_folder}/entries"

    def fold(batch: DataFrame, batch_id: int) -> None:
        store = CountStore(spark, f"{state_folder}/totals")
        if (store.latest() or 0) > batch_id:
            return
        usable = batch.where(F.col("order_id").isNotNull() & F.col("item").isNotNull()).select("entry_id", "order_id", "item")
        earlier = [n for n in storage.list_names(spark, root) if n.startswith("batch=") and int(n[6:]) < batch_id]
        seen = spark.read.schema(usable.schema).parquet(*[f"{root}/{n}" for n in earlier]) if earlier else spark.createDataFrame([], usable.schema)
        written = f"{root}/batch={batch_id}"
        unseen_entries(usable, seen, tasks_for(batch, seen)).write.mode("overwrite").parquet(written)
        _commit_batch(store, batch_id, _entry_delta(seen, spark.read.schema(usable.schema).parquet(written), item))

    writer = rows.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def entry_stream_totals(spark: SparkSession, state_folder: str) -> DataFrame:
    """The published counts of an entry stream."""
    return CountStore(spark, f"{state_folder}/totals").totals()
