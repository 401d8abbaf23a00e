"""The log store holds exactly the bytes that the commands leave (made-up paths and lines)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from copurchase.plans.uploads import publish_log_store
from copurchase.sources import log_store

SCHEMA = "upload_id bigint, uploaded_at timestamp, target string, op string, content string"


def files_in(folder: str) -> dict[str, bytes]:
    folder = folder.removeprefix("file:")
    return {os.path.relpath(f"{d}/{n}", folder): open(f"{d}/{n}", "rb").read() for d, _, names in os.walk(folder) for n in names}


def test_files_hold_what_was_sent(spark, scratch):
    steps = [
        ("/a/1.txt", "put", "1|x\r\n2|y"), ("/a/1.txt", "append", "|z\n"), ("/a/1.txt", "append", None), ("/a/1.txt", "append", "3|é"),
        ("/a/empty.txt", "put", ""), ("/b/gone.txt", "put", "1|x\n"), ("/b/gone.txt", "delete", None),
        ("/b/again.txt", "put", "old"), ("/b/again.txt", "delete", None), ("/b/again.txt", "put", "﻿7|q\n"), ("/b/again.txt", "put", "no"),
        ("/a/1.txt", "rename", "unknown"), ("/c/never.txt", "append", "x"), ("/c/never.txt", "touch", "x"),
    ] + [("/c/long name.txt", "append" if i else "put", f"{i}|a|b\n") for i in range(500)]
    rows = [(i, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i // 3), t, op, c) for i, (t, op, c) in enumerate(steps)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/log_uploads.parquet")
    report = publish_log_store(spark, scratch, f"{scratch}/store").collect()
    want = {
        "a/1.txt": "1|x\r\n2|y|z\n3|é".encode(), "a/empty.txt": b"", "b/again.txt": "﻿7|q\n".encode(),
        "c/long name.txt": b"".join(b"%d|a|b\n" % i for i in range(500)),
    }
    assert files_in(f"{scratch}/store") == want
    assert {r.target: (r.length, r.n_lines) for r in report} == {f"/{t}": (len(b), len(b.split(b"\n")) - (b[-1:] in (b"\n", b""))) for t, b in want.items()}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/store-rejected").select("upload_id", "reason").collect()} == {(10, "exists"), (12, "missing")}
    assert not [n for n in os.listdir(scratch.removeprefix("file:")) if n.startswith("store-") and n != "store-rejected"]
    with pytest.raises(FileExistsError):
        publish_log_store(spark, scratch, f"{scratch}/store")


def test_targets_stay_inside_the_store():
    assert log_store.relative_path("/a/b c.txt") == "a/b c.txt"
    for bad in ("/a/../../b", "", "/a//b", "./a"):
        with pytest.raises(ValueError):
            log_store.relative_path(bad)
