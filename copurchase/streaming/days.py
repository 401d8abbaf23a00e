"""Daily pair counts from a stream of order lines, with an allowance for late ones.

A line belongs to the UTC day of its order and counts if it is loaded before the
day's allowance ends. Lines of open days are kept as they come. Once a line
loaded after a day's allowance has been seen, the day is final: its pairs are
counted once, and its lines are not read again. So the state that a batch reads
covers the open days only, however long the stream has run.

Everything a batch writes lies in folders named after it, and
``progress/batch=<id>`` comes last. A batch that the engine replays after a stop
either finds its progress and does nothing, or writes the same again."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from copurchase.operators.cooccurrence import PAIRS, expand_pairs, sum_by
from copurchase.operators.tasks import tasks_for
from copurchase.sources import storage

DAY_MICROS = 86_400_000_000

LINES = "entry_id bigint, order_id bigint, item string, day int, batch bigint"
COUNTS = "day int, item_a string, item_b string, cnt bigint, batch bigint"
PROGRESS = "first_open int, line_batch bigint, last_day int"


class Progress(NamedTuple):
    """Where a stream stands: the last finished batch, the first day (since 1970)
    that is still open, and the last day of each batch that holds open lines."""

    batch: int = -1
    first_open: int = -(2**31)
    last_days: dict[int, int] = {}


def read_progress(spark: SparkSession, state_folder: str) -> Progress:
    root = f"{state_folder}/progress"
    done = [int(n[6:]) for n in storage.list_names(spark, root) if storage.exists(spark, f"{root}/{n}/_SUCCESS")]
    if not done:
        return Progress()
    rows = spark.read.schema(PROGRESS).parquet(f"{root}/batch={max(done)}").collect()  # a row for each batch with open lines
    return Progress(max(done), rows[0].first_open, {r.line_batch: r.last_day for r in rows if r.line_batch is not None})


def open_lines(spark: SparkSession, state_folder: str, progress: Progress) -> DataFrame:
    """The lines of all days that are still open."""
    root = f"{state_folder}/lines"
    if not progress.last_days:
        return spark.createDataFrame([], LINES)
    lines = spark.read.schema(LINES).option("basePath", root).parquet(*[f"{root}/batch={b}" for b in progress.last_days])
    return lines.where(F.col("day") >= progress.first_open)


def count_days(lines: DataFrame) -> DataFrame:
    """Pairs counts of each day's orders: ``day, item_a, item_b, cnt``.

    Orders are dealt by ranges of days, so that a task meets the pairs of a few
    days only and sums most of their repeats before the shuffle."""
    dealt = lines.repartitionByRange(tasks_for(lines), "day", "order_id")
    items = dealt.groupBy("day", "order_id", "item").agg(F.count("*").alias("m"))
    bags = items.groupBy("day", "order_id").agg(F.sort_array(F.collect_list(F.struct("item", "m"))).alias("bag"))
    return sum_by(expand_pairs(bags, ["day"], (PAIRS,)), ["day", "item_a", "item_b"])


def start_daily_count_stream(
    rows: DataFrame, state_folder: str, checkpoint: str, lateness_days: int = 2, trigger_once: bool = True
) -> StreamingQuery:
    """Count pairs by day over a stream of order lines (``entry_id, order_id,
    item, ordered_at, loaded_at``) that arrive in the order of ``loaded_at``.

    Lines without an order or item are ignored, and an entry delivered again
    counts once. A line loaded more than ``lateness_days`` after the end of its
    day, or after its day became final, is dropped and listed by :func:`late_lines`."""
    spark = rows.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        before = read_progress(spark, state_folder)
        if before.batch >= batch_id:
            return
        day = F.floor(F.unix_micros("ordered_at") / DAY_MICROS).cast("int")
        seen = open_lines(spark, state_folder, before).select("entry_id")
        tasks = tasks_for(batch, seen)
        usable = batch.where("order_id IS NOT NULL AND item IS NOT NULL").repartition(tasks, "entry_id")
        usable = usable.dropDuplicates(["entry_id"]).withColumn("day", day)
        allowed = (F.col("day") + 1 + lateness_days).cast("bigint") * DAY_MICROS
        on_time = (F.unix_micros("loaded_at") <= allowed) & (F.col("day") >= before.first_open)
        late = usable.where(~on_time).select("entry_id", "order_id", "item", "ordered_at", "loaded_at")
        late.write.mode("overwrite").parquet(f"{state_folder}/late/batch={batch_id}")

        fresh = usable.where(on_time).select("entry_id", "order_id", "item", "day")
        fresh = fresh.join(seen.repartition(tasks, "entry_id"), "entry_id", "left_anti")
        written = f"{state_folder}/lines/batch={batch_id}"
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(written)

        last_day = spark.read.schema(LINES).parquet(written).agg(F.max("day")).first()[0]
        loaded = batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        first_open = before.first_open if loaded is None else max(before.first_open, -(-loaded // DAY_MICROS) - 1 - lateness_days)
        last_days = before.last_days | ({} if last_day is None else {batch_id: last_day})
        closing = open_lines(spark, state_folder, before._replace(last_days=last_days)).where(F.col("day") < first_open)
        count_days(closing).write.mode("overwrite").parquet(f"{state_folder}/final/batch={batch_id}")

        still_open = [(first_open, b, d) for b, d in last_days.items() if d >= first_open]
        progress = spark.createDataFrame(still_open or [(first_open, None, None)], PROGRESS)
        progress.coalesce(1).write.mode("overwrite").parquet(f"{state_folder}/progress/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def final_counts(spark: SparkSession, state_folder: str) -> DataFrame:
    """The counts of the days that no later line can change."""
    progress = read_progress(spark, state_folder)
    if progress.batch < 0:
        counts = spark.createDataFrame([], COUNTS)
    else:
        counts = spark.read.schema(COUNTS).parquet(f"{state_folder}/final").where(F.col("batch") <= progress.batch)
    return counts.select(F.date_from_unix_date("day").alias("day"), "item_a", "item_b", "cnt")


def daily_counts(spark: SparkSession, state_folder: str) -> DataFrame:
    """All counts so far: final days as they were counted, open ones from their lines."""
    current = count_days(open_lines(spark, state_folder, read_progress(spark, state_folder)))
    return final_counts(spark, state_folder).unionByName(current.withColumn("day", F.date_from_unix_date("day")))


def late_lines(spark: SparkSession, state_folder: str) -> DataFrame:
    """The lines dropped as too late."""
    return spark.read.parquet(f"{state_folder}/late").drop("batch")
