"""Replaying a log of file commands (``put``, ``append``, ``delete``) against
a log store, to know which files exist afterwards and what they hold.

Per target, commands apply in ``uploaded_at`` order, ties by ``upload_id``:

* ``put`` creates the file if it does not exist, else it is rejected;
* ``append`` adds its content at the end of an existing file, else it is
  rejected;
* ``delete`` removes an existing file and otherwise does nothing.

An op of another name changes nothing.

The replay never concatenates a file in one row, and no task sees all commands
of a file. Commands are sorted into slices of one partition each. A file exists
before a command if the last earlier ``put`` or ``delete`` was a ``put``; where
its slice has none, the last one of earlier slices counts, from a table of one
row for each file and slice. The surviving file is its last accepted ``put`` plus
every later ``append``. Its lines come from cutting each content at ``\\n`` and
numbering the pieces with a running sum of newline counts, again slice by slice;
a piece without a final newline fuses with the next content's first piece,
exactly as bytes joined end to end would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.operators.numbering import slice_of, sliced

COMMAND_COLUMNS = ("upload_id", "uploaded_at", "target", "op")


def replay_commands(commands: DataFrame) -> DataFrame:
    """Each command with its effect: ``upload_id, uploaded_at, target, op,
    seq, existed, accepted, reason, live`` where ``live`` marks the commands
    whose content makes up a file that exists at the end. ``seq`` grows with
    the order in which a file's commands apply."""
    ordered = sliced(commands.select(*COMMAND_COLUMNS), ["target", "uploaded_at", "upload_id"]).withColumnRenamed("_at", "seq")
    ordered = ordered.withColumns({"_slice": slice_of("seq"), "_state": F.when(F.col("op").isin("put", "delete"), F.col("op"))})
    files = Window.partitionBy("target")
    earlier = files.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_state").isNotNull(), F.struct("seq", "_state")))

    ends = ordered.groupBy("target", "_slice").agg(last.alias("_last"))
    before = ends.select("target", "_slice", F.max("_last").over(earlier)["_state"].alias("_before"))
    own = Window.partitionBy("target", "_slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    state = F.coalesce(F.last("_state", ignorenulls=True).over(own), F.col("_before"), F.lit("delete"))
    steps = ordered.join(before, ["target", "_slice"]).withColumn("existed", state == "put")

    creates = (F.col("op") == "put") & ~F.col("existed")
    ends = steps.groupBy("target", "_slice").agg(F.max(F.when(creates, F.col("seq"))).alias("_created"), last.alias("_last"))
    ends = ends.select("target", "_slice", F.max("_created").over(files).alias("_created"), F.max("_last").over(files)["_state"].alias("_final"))
    steps = steps.join(ends, ["target", "_slice"])

    reason = F.when((F.col("op") == "put") & F.col("existed"), "exists").when((F.col("op") == "append") & ~F.col("existed"), "missing")
    joins_file = (F.col("seq") == F.col("_created")) | ((F.col("op") == "append") & (F.col("seq") > F.col("_created")))
    live = F.coalesce((F.col("_final") == "put") & joins_file, F.lit(False))
    return steps.select(*COMMAND_COLUMNS, "seq", "existed", reason.isNull().alias("accepted"), reason.alias("reason"), live.alias("live"))


def rejected_commands(replayed: DataFrame) -> DataFrame:
    """``upload_id, target, op, reason`` of the commands that failed."""
    return replayed.where(F.col("reason").isNotNull()).select("upload_id", "target", "op", "reason")


def final_contents(commands: DataFrame, replayed: DataFrame) -> DataFrame:
    """What the files that exist after the replay are made of: ``target, seq,
    content``, to be joined in the order of ``seq``. NULL counts as empty."""
    content = commands.select("upload_id", F.coalesce("content", F.lit("")).alias("content"))
    return replayed.where("live").select("upload_id", "target", "seq").join(content, "upload_id").select("target", "seq", "content")


def final_lines(commands: DataFrame, replayed: DataFrame | None = None) -> DataFrame:
    """Every line of every file that exists after the replay: ``target,
    line_no, value`` (no ``\\n``; ``\\r`` and byte-order marks stay)."""
    contents = final_contents(commands, replay_commands(commands) if replayed is None else replayed)
    newlines = F.length("content") - F.length(F.replace("content", F.lit("\n"), F.lit("")))
    contents = contents.withColumns({"_slice": slice_of("seq"), "_nl": newlines})
    files = Window.partitionBy("target")
    earlier = files.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = contents.groupBy("target", "_slice").agg(F.sum("_nl").alias("_n"))
    sums = sums.select("target", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(files).alias("_newlines"))
    own = Window.partitionBy("target", "_slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = contents.join(sums, ["target", "_slice"]).withColumn("_offset", F.col("_before") + F.coalesce(F.sum("_nl").over(own), F.lit(0)))
    pieces = placed.select("target", "seq", "_offset", "_newlines", F.posexplode(F.split("content", "\n", -1)).alias("_j", "_piece"))
    lines = pieces.groupBy("target", (F.col("_offset") + F.col("_j") + 1).alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "_piece"))).alias("_parts"),
        F.max("_newlines").alias("_newlines"),
    )
    value = F.array_join(F.transform("_parts", lambda p: p["_piece"]), "")
    out = lines.select("target", F.col("line_no").cast("bigint").alias("line_no"), value.alias("value"), "_newlines")
    return out.where((F.col("line_no") <= F.col("_newlines")) | (F.col("value") != "")).select("target", "line_no", "value")
