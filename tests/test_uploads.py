"""File-command replay on hand-built command logs (made-up paths and lines)."""

from __future__ import annotations

import datetime as dt

from copurchase.sources.uploads import final_lines, rejected_commands, replay_commands

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "upload_id bigint, uploaded_at timestamp, target string, op string, content string"


def commands(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(minutes=m), t, op, c) for i, m, t, op, c in rows], SCHEMA)


def files(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["target"], {})[r["line_no"]] = r["value"]
    return {t: [v[i] for i in sorted(v)] for t, v in out.items()}


def test_fusing_rejections_and_recreation(spark):
    cmds = commands(spark, [
        (1, 0, "/a", "append", "lost\n"),
        (2, 1, "/a", "put", "1|x|y\n2|x"),
        (3, 2, "/a", "append", "|z\n"),
        (4, 3, "/a", "put", "ignored\n"),
        (5, 4, "/b", "put", "\ufeff9|p|q\r\n"),
        (6, 5, "/b", "delete", None),
        (7, 6, "/b", "delete", None),
        (8, 7, "/b", "append", "nope\n"),
        (9, 8, "/b", "put", "3|p\n\n4|q"),
        (10, 9, "/c", "put", ""),
        (11, 9, "/d", "put", "only\n"),
        (12, 10, "/d", "delete", None),
    ])
    replayed = replay_commands(cmds)
    assert files(final_lines(cmds, replayed)) == {"/a": ["1|x|y", "2|x|z"], "/b": ["3|p", "", "4|q"]}
    rej = {(r["upload_id"], r["reason"]) for r in rejected_commands(replayed).collect()}
    assert rej == {(1, "missing"), (4, "exists"), (8, "missing")}


def test_ties_are_broken_by_upload_id(spark):
    cmds = commands(spark, [(2, 0, "/t", "append", "b\n"), (1, 0, "/t", "put", "a\n")])
    assert files(final_lines(cmds)) == {"/t": ["a", "b"]}


def test_many_contents_without_newlines_fuse_into_one_line(spark):
    cmds = commands(spark, [(1, 0, "/f", "put", "a")] + [(i, i, "/f", "append", "b") for i in range(2, 40)])
    assert files(final_lines(cmds)) == {"/f": ["a" + "b" * 38]}
