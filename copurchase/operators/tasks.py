"""How many tasks share a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 1_000_000


def tasks_for(*tables: DataFrame) -> int:
    """The number of tasks that a shuffle of all ``tables`` needs: one for each
    :data:`ROWS_PER_TASK` rows, so that the memory of a task does not grow with
    the tables, and at least one for each core. The tables are counted, so they
    should be stored ones."""
    rows = sum(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
