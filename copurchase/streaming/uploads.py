"""Applying file commands to the log store as they arrive.

Each batch of commands is added to the command history (``<state>/history``),
then the files it touches are replayed over their whole history, so order
across batches is always the commands' own order. The current lines of every
file are published as a new version of ``<state>/lines`` (untouched files are
carried over), and the batch's rejected commands go to
``<state>/rejected/batch=<id>``. A version with ``_SUCCESS`` is the commit;
batches the engine replays after a restart find theirs and do nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from copurchase.sources import storage
from copurchase.sources.uploads import final_lines, rejected_commands, replay_commands

LINES_SCHEMA = "target string, line_no bigint, value string"


def _latest(spark: SparkSession, folder: str) -> int | None:
    found = [
        int(n[2:]) for n in storage.list_names(spark, folder)
        if n.startswith("v=") and storage.exists(spark, f"{folder}/{n}/_SUCCESS")
    ]
    return max(found) if found else None


def current_lines(spark: SparkSession, state_folder: str) -> DataFrame:
    """The published lines of every existing file."""
    folder = f"{state_folder}/lines"
    v = _latest(spark, folder)
    if v is None:
        return spark.createDataFrame([], LINES_SCHEMA)
    return spark.read.schema(LINES_SCHEMA).parquet(f"{folder}/v={v:012d}")


def start_upload_stream(commands: DataFrame, state_folder: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Apply a stream of file commands (``upload_id, uploaded_at, target,
    op, content``) to the log store kept under ``state_folder``."""
    spark = commands.sparkSession
    history_root = f"{state_folder}/history"
    lines_root = f"{state_folder}/lines"

    def apply(batch: DataFrame, batch_id: int) -> None:
        base = _latest(spark, lines_root)
        if base is not None and base >= batch_id + 1:
            return
        cols = ["upload_id", "uploaded_at", "target", "op", "content"]
        batch.select(*cols).write.mode("overwrite").parquet(f"{history_root}/batch={batch_id}")
        done = [
            f"{history_root}/{n}" for n in storage.list_names(spark, history_root)
            if n.startswith("batch=") and int(n[6:]) <= batch_id
            and (int(n[6:]) == batch_id or (base is not None and int(n[6:]) <= base - 1))
        ]
        history = spark.read.parquet(*done).select(*cols)
        touched = spark.read.parquet(f"{history_root}/batch={batch_id}").select("target").distinct()
        relevant = history.join(touched, "target", "left_semi")
        replayed = replay_commands(relevant)
        this_batch = spark.read.parquet(f"{history_root}/batch={batch_id}").select("upload_id")
        rejected_commands(replayed).join(this_batch, "upload_id", "left_semi").write.mode("overwrite").parquet(
            f"{state_folder}/rejected/batch={batch_id}"
        )
        kept = current_lines(spark, state_folder).join(touched, "target", "left_anti")
        fresh = final_lines(relevant, replayed)
        kept.unionByName(fresh).write.mode("overwrite").parquet(f"{lines_root}/v={batch_id + 1:012d}")

    writer = commands.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def rejected_so_far(spark: SparkSession, state_folder: str) -> DataFrame:
    """Every command rejected by the stream so far."""
    return spark.read.parquet(f"{state_folder}/rejected").select("upload_id", "target", "op", "reason")
