"""A log of pair counts that commits counts and progress together.

Each version is one Parquet dataset written by one Spark job, partitioned by
``kind``: ``kind=total`` rows hold counts (``key`` columns plus ``cnt``) and
``kind=mark`` rows record progress (the files or the stream batch already
counted). Spark's output committer publishes a job's files and its ``_SUCCESS``
marker only when every task has finished, so a version is either complete or
ignored: after a crash the next run starts from the last version with
``_SUCCESS`` and, because marks travel with the counts, skips exactly the work
those counts already contain.

A version holds what its batch added, so a small batch writes little. Every
:data:`FANOUT`-th version also takes in the ones before it, every
``FANOUT ** 2``-th those of a longer stretch, and so on. The totals are thus the
sum of a few versions, and a row is written again only as often as the log grows
:data:`FANOUT`-fold. Old versions are left in place for readers still using them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.operators.cooccurrence import sum_by
from copurchase.sources import storage

VERSION_PREFIX = "v="

#: Versions that are merged into one at a time.
FANOUT = 8


def versions_in(version: int) -> int:
    """How many versions, itself included, a version sums up."""
    n = 1
    while version % (n * FANOUT) == 0:
        n *= FANOUT
    return n


class CountStore:
    """Running counts keyed by ``keys`` with progress marks, under ``folder``.
    Versions are numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = ("item_a", "item_b")):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        fields = [T.StructField(k, T.StringType()) for k in self.keys]
        self.schema = T.StructType(
            fields + [T.StructField("cnt", T.LongType()), T.StructField("mark", T.StringType()), T.StructField("kind", T.StringType())]
        )

    def _version_dir(self, version: int) -> str:
        return f"{self.folder}/{VERSION_PREFIX}{version:012d}"

    def _committed(self, below: int | None = None):
        """Numbers of the committed versions, newest first."""
        for name in reversed(storage.list_names(self.spark, self.folder)):
            if name.startswith(VERSION_PREFIX):
                version = int(name[len(VERSION_PREFIX):])
                if (below is None or version < below) and storage.exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                    yield version

    def latest(self) -> int | None:
        """The newest committed version number, or None."""
        return next(self._committed(), None)

    def parts(self, below: int | None = None, above: int = 0) -> list[int]:
        """The versions that add up to all committed ones between two numbers."""
        found: list[int] = []
        for version in self._committed(below):
            if version <= above:
                break
            if not found or version <= found[-1] - versions_in(found[-1]):
                found.append(version)
        return found

    def _rows(self, versions: list[int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.option("basePath", self.folder).schema(self.schema).parquet(*map(self._version_dir, versions))

    def _sums(self, rows: DataFrame) -> DataFrame:
        return sum_by(rows, self.keys)

    def totals(self) -> DataFrame:
        """The counts of all versions together: keys and ``cnt``."""
        return self._sums(self._rows(self.parts()).where(F.col("kind") == "total"))

    def marks(self) -> DataFrame:
        """The progress marks of all versions: ``mark``."""
        return self._rows(self.parts()).where(F.col("kind") == "mark").select("mark")

    def commit(self, version: int, delta: DataFrame, marks: DataFrame) -> None:
        """Add ``delta`` (keys, ``cnt``) and ``marks`` as ``version`` in one job.
        Keys may repeat in ``delta``; the version sums them. Pairs whose change is
        zero are left out."""
        counts, marks = self._sums(delta), marks.select(F.col("mark").cast("string"))
        merged = self.parts(version, version - versions_in(version))
        if merged:
            earlier = self._rows(merged)
            counts = self._sums(counts.unionByName(earlier.where(F.col("kind") == "total").select(*self.keys, "cnt")))
            marks = marks.unionByName(earlier.where(F.col("kind") == "mark").select("mark"))
        counts = counts.where(F.col("cnt") != 0)
        rows = counts.withColumn("kind", F.lit("total")).unionByName(marks.withColumn("kind", F.lit("mark")), allowMissingColumns=True)
        rows.write.mode("overwrite").partitionBy("kind").parquet(self._version_dir(version))
