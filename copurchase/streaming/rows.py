"""Row-by-row streams: checks that need no state across batches.

Each is a Structured Streaming query whose sink is a Parquet folder. The
file sink records every committed batch in its own metadata log, and the
checkpoint records the source offsets, so after a stop the query resumes at
the next unprocessed row and no row is written twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from copurchase.plans.result_files import validate_request_rows
from copurchase.sources.order_log import duplicate_lines, parse_log_lines


def _start(df: DataFrame, output: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start(output)


def start_duplicate_line_stream(rows: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Flag order-log lines (``file, line_no, value``) with repeated items
    as they arrive."""
    return _start(duplicate_lines(parse_log_lines(rows)), output, checkpoint, trigger_once)


def start_request_validation_stream(rows: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Validate advisor prompts (``request_id, item, ...``) as they arrive."""
    return _start(validate_request_rows(rows), output, checkpoint, trigger_once)
