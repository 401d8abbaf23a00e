"""Writing files of exact bytes to given paths, many at a time.

Spark's own writers name their files themselves and end every line, so they
can't put a log file back as it was sent. Here each task writes the files of its
partition straight through the store's file system, piece by piece."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from copurchase.sources import storage

REPORT = "target string, length bigint, n_lines bigint"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it. Executors need
    the client libraries of the store's scheme (none for mounted folders)."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def relative_path(target: str) -> str:
    """A target's place in the store. One that would leave the store is an error."""
    parts = target.strip("/").split("/")
    if any(part in ("", ".", "..") for part in parts):
        raise ValueError(f"not a path inside the store: {target!r}")
    return "/".join(parts)


class _Pieces:
    """One file in the making, under a name that no other attempt uses."""

    def __init__(self, folder: str, target: str):
        self.target, self.length, self.newlines, self.last = target, 0, 0, b""
        self.path = f"{folder}/{uuid.uuid4().hex}"
        system, path = file_system(self.path)
        self.stream = system.open_output_stream(path)

    def add(self, content: bytes) -> None:
        self.stream.write(content)
        self.length += len(content)
        self.newlines += content.count(b"\n")
        self.last = content[-1:] or self.last

    def close(self) -> dict[str, str | int]:
        self.stream.close()
        lines = self.newlines + (self.last not in (b"", b"\n"))
        return {"target": self.target, "length": self.length, "n_lines": lines, "path": self.path}


def write_store(contents: DataFrame, store: str) -> DataFrame:
    """Write files from their pieces (``target, seq, content``) to the new folder
    ``store``, each under its target path, and list them: ``target, length`` in
    bytes, ``n_lines``. A piece may be empty, and so may a file.

    The store appears whole or not at all. Tasks write under names of their own,
    so that a repeated or lost attempt leaves no trace in the result; a second
    job moves the files of the attempts that counted to their places, and one
    rename publishes the folder. An existing ``store`` is refused. So it never
    holds files that a replay deleted. One task writes a file from start to end,
    and holds one batch of its pieces at a time."""
    spark = contents.sparkSession
    if storage.exists(spark, store):
        raise FileExistsError(f"the log store exists: {store}")
    building = f"{store.rstrip('/')}-{uuid.uuid4().hex}"
    system, path = file_system(building)
    for part in ("attempts", "files"):
        system.create_dir(f"{path}/{part}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            done = []
            for target, content in zip(batch.column("target").to_pylist(), batch.column("content").cast(pa.binary()).to_pylist()):
                if file is None or file.target != target:
                    done += [file.close()] if file else []
                    file = _Pieces(f"{building}/attempts", target)
                file.add(content)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if file:
            yield pa.RecordBatch.from_pylist([file.close()])

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                place = f"{building}/files/{relative_path(row['target'])}"
                system, source = file_system(row["path"])
                _, place = file_system(place)
                system.create_dir(place.rpartition("/")[0])
                if system.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt moved it
                    system.move(source, place)
            yield batch.drop_columns(["path"])

    ordered = contents.select("target", "seq", "content").repartition("target").sortWithinPartitions("target", "seq")
    written = storage.stored(ordered.mapInArrow(write, f"{REPORT}, path string"), "written-files")
    report = storage.stored(written.mapInArrow(publish, REPORT), "log-store-files")
    storage.rename(spark, f"{building}/files", store)
    system.delete_dir(path)
    return report
