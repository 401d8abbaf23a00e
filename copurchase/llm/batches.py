"""Arrow batches in parts of bounded size, for functions that work on whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: UTF-8 bytes of text that a function holds as Python or numpy values at a time.
PART_BYTES = 1 << 19


#: Rows that Spark sends to a function at a time, if the session doesn't say.
BATCH_ROWS = 500
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Spark's default of 10,000 rows suits numbers; as many texts fill both the
    JVM's and Python's memory. A session's own setting stays."""
    if spark.conf.get(_ROWS_SETTING) == "10000":
        spark.conf.set(_ROWS_SETTING, str(BATCH_ROWS))


def text_parts(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PART_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with about ``most`` bytes of text each (one longer
    text stands alone), and the length in bytes of each text; null counts as 0."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(size) - size) // most
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1] + 1))
        for start, end in zip(edges[:-1], edges[1:]):
            yield batch.slice(start, end - start), size[start:end]


def text_bytes(part: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """All texts of a part as one array of bytes, and where each text starts and the last ends."""
    texts = pc.fill_null(part.column(column).cast(pa.large_binary()), b"")
    texts = pa.concat_arrays([texts])  # a copy that starts at its buffers' beginning
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]
