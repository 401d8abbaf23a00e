"""Folders on the cluster's shared file system.

Jobs that publish folders or keep state take their paths as arguments. The
helpers here only resolve a session's shared folder (the one named by
``spark.checkpoint.dir``) and talk to the Hadoop file system for metadata
operations: existence checks, listings and renames. No data passes through
them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    A cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh scratch folder, since there every task shares
    the machine's file system."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the session's shared folder and read from there.
    Later steps see the same rows even if an executor is lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of ``folder`` (empty if it is missing)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename on HDFS-like stores; creates the target's parent."""
    fs, jsrc = _fs(spark, src)
    jdst = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"rename failed: {src} -> {dst}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, failing if it exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write ``content`` to a new file in the shared folder and let Spark copy it
    to every executor, later ones included. Returns the name by which tasks find
    their copy with ``SparkFiles.get``."""
    fs, jpath = _fs(spark, new_folder(spark, name))
    out = fs.create(jpath, False)
    try:
        for start in range(0, len(content), 1 << 22):
            out.write(bytearray(content[start : start + (1 << 22)]))
    finally:
        out.close()
    spark.sparkContext.addFile(fs.makeQualified(jpath).toString())
    return jpath.getName()
