"""Jobs over the log of file commands run against the order-log store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copurchase.operators.cooccurrence import PAIRS, STRIPES, pair_counts
from copurchase.sources.log_store import write_store
from copurchase.sources.order_log import log_bags
from copurchase.sources.storage import new_folder, stored
from copurchase.sources.tables import table
from copurchase.sources.uploads import final_contents, final_lines, rejected_commands, replay_commands


def _commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_uploads")


def _publish(commands: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Replay once, write the surviving files to ``store`` and the rejected
    commands to ``<store>-rejected``. Returns the replay and the list of files."""
    replayed = stored(replay_commands(commands), "replayed-commands")
    files = write_store(final_contents(commands, replayed), store)
    rejected_commands(replayed).write.parquet(store + "-rejected")
    return replayed, files


def publish_log_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the log files that exist after all commands to the new folder
    ``store`` (under the shared folder when not given), byte for byte, and list
    them: ``target, length, n_lines``. Rejected commands and their reasons go to
    ``<store>-rejected``."""
    return _publish(_commands(spark, tables_dir), store or new_folder(spark, "log-store"))[1]


def apply_log_uploads(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """As :func:`publish_log_store`, but returns every line of every file:
    ``target, line_no, value``."""
    commands = _commands(spark, tables_dir)
    return final_lines(commands, _publish(commands, store or new_folder(spark, "log-store"))[0])


def rejected_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commands that fail during the replay, with the reason."""
    return rejected_commands(replay_commands(_commands(spark, tables_dir)))


def uploaded_log_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both counting rules over the log files as they stand after the
    replay; every line is one basket."""
    lines = final_lines(_commands(spark, tables_dir))
    return pair_counts(log_bags(lines, "line_no"), (PAIRS, STRIPES))


# Check SQL (DuckDB): the replay as a recursive walk over each target's
# commands, carrying the file's existence and its text from step to step.
REPLAY_SQL = r"""
WITH RECURSIVE c AS (
  SELECT upload_id, target, op, coalesce(content, '') AS content,
         row_number() OVER (PARTITION BY target ORDER BY uploaded_at, upload_id) AS seq
  FROM log_uploads
), walk(target, seq, upload_id, op, ex, body, reason) AS (
  SELECT target, seq, upload_id, op,
         op = 'put', CASE WHEN op = 'put' THEN content ELSE '' END,
         CASE WHEN op = 'append' THEN 'missing' END
  FROM c WHERE seq = 1
  UNION ALL
  SELECT c.target, c.seq, c.upload_id, c.op,
         CASE WHEN c.op = 'put' THEN true WHEN c.op = 'delete' THEN false ELSE w.ex END,
         CASE WHEN c.op = 'put' AND NOT w.ex THEN c.content
              WHEN c.op = 'append' AND w.ex THEN w.body || c.content
              WHEN c.op = 'delete' THEN '' ELSE w.body END,
         CASE WHEN c.op = 'put' AND w.ex THEN 'exists' WHEN c.op = 'append' AND NOT w.ex THEN 'missing' END
  FROM walk w JOIN c ON c.target = w.target AND c.seq = w.seq + 1
)
SELECT * FROM walk
"""
REJECTED_UPLOADS_SQL = f"SELECT upload_id, target, op, reason FROM ({REPLAY_SQL}) WHERE reason IS NOT NULL"
APPLY_LOG_UPLOADS_SQL = f"""
WITH last AS (
  SELECT target, ex, body FROM ({REPLAY_SQL}) QUALIFY seq = max(seq) OVER (PARTITION BY target)
), cut AS (
  SELECT target, CASE WHEN suffix(body, chr(10)) THEN body[1:-2] ELSE body END AS body
  FROM last WHERE ex AND body <> ''
)
SELECT target, CAST(g.i AS BIGINT) AS line_no, string_split(body, chr(10))[g.i] AS value
FROM cut, range(1, len(string_split(body, chr(10))) + 1) AS g(i)
"""


PUBLISH_LOG_STORE_SQL = f"""
SELECT target, CAST(strlen(body) AS BIGINT) AS length,
       CAST(len(body) - len(replace(body, chr(10), '')) + (body <> '' AND NOT suffix(body, chr(10)))::INT AS BIGINT) AS n_lines
FROM (SELECT target, ex, body FROM ({REPLAY_SQL}) QUALIFY seq = max(seq) OVER (PARTITION BY target)) WHERE ex
"""


def _uploaded_counts_sql() -> str:
    from copurchase.plans.order_log import LOG_BOTH_COUNTS_SQL

    source = f"FROM (SELECT target AS file, line_no, value FROM ({APPLY_LOG_UPLOADS_SQL}))"
    return LOG_BOTH_COUNTS_SQL.replace("FROM order_log", source)


UPLOADED_LOG_PAIR_COUNTS_SQL = _uploaded_counts_sql()
