"""Removal of long byte strings that occur more than once in a corpus.

Sorting the suffixes at every byte would need many times the corpus's size.
Equal strings, however, share their least fingerprint of 32 bytes. It serves as
the leading token of all suffixes around it, so only suffixes with the same
leading token can agree for long. The order of tokens is cut at splitters into
ranges, one for each task, which never part equal tokens.

1. Each text becomes runs: neighbouring suffixes with the same leading token. A
   first exchange of fingerprints finds the tokens that occur in several runs;
   most of a corpus ends here. Equal runs are repeated as a whole.
2. The other runs' texts are sent to their range. There their suffixes are sorted
   by token and content, and neighbours in that order are compared. A token with
   more suffixes than a task should hold is split further: its suffixes are dealt
   by a fingerprint of their content.
3. Repeated suffixes become spans of bytes, which are cut out of the texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copurchase.llm.batches import PART_BYTES, text_bytes, text_parts, use_small_batches
from copurchase.llm.shingles import byte_spans
from copurchase.sources.storage import new_folder
from copurchase.sources.tables import table

#: Bytes behind a fingerprint.
GRAM = 32

#: Bytes of text whose runs are packed together.
PACK_BYTES = 16 << 20

#: Ranges of tokens for each shuffle partition. A task holds one at a time.
RANGES = 8

#: Suffixes of one token that are compared in one task. Beyond it they are dealt
#: by content; the result is the same.
CROWD = 1 << 21

PACKED = "part int, runs binary"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def token_runs(text: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of suffixes with the same leading token: the token, a fingerprint of
    all bytes that the suffixes' first ``length`` bytes cover, the text's number,
    the first and last suffix's place in it, and whether the token occurs there
    more than once, so that the run may repeat within itself."""
    sizes = np.diff(at)
    if not (sizes >= length).any():
        return [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 4
    spans = byte_spans(text)
    grams = np.arange(len(text) - GRAM + 1)
    grams = spans.hashes(grams, grams + GRAM)
    width = length - GRAM + 1
    least = window_minima(grams, width)
    whole = np.zeros(len(text) + 1, np.int8)
    long = sizes >= length
    whole[at[:-1][long]] += 1
    whole[at[1:][long] - length + 1] -= 1
    inside = np.cumsum(whole)[: len(least)] > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    new[at[:-1][long]] = True
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(least))  # the next run's start, or the end of the text's suffixes
    row = np.searchsorted(at, starts, side="right") - 1
    ends = np.minimum(stops, at[row + 1] - length + 1) - 1
    token, window = least[starts], np.lib.stride_tricks.sliding_window_view(grams, width)
    first = starts + np.argmax(window[starts] == token[:, None], axis=1)
    last = ends + width - 1 - np.argmax(window[ends][:, ::-1] == token[:, None], axis=1)
    return [token, spans.hashes(starts, ends + length), row, starts - at[row], ends - at[row], (first != last).astype(np.int64)]


def tied(token: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of runs sorted by token and content: which come first of their token,
    which have company, and which have company of other contents."""
    first = np.concatenate([[True], token[1:] != token[:-1]])[: len(token)]
    group = np.cumsum(first) - 1
    size = np.bincount(group)
    change = np.concatenate([[False], content[1:] != content[:-1]])[: len(token)] & ~first
    mixed = np.bincount(group, weights=change, minlength=len(size)) > 0
    return first, size[group] > 1, mixed[group]


def answers(token: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray, look: np.ndarray) -> pa.Table:
    return pa.table([token.view(np.int64), doc, start, end, look], ["token", "doc_id", "first", "last", "look"])


ANSWERS = "token long, doc_id long, first long, last long, look boolean"


def repeated_runs(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Runs whose token occurs in several runs (token, doc_id, first, last suffix), and
    whether to look at their suffixes one by one (else all are repeated).

    Runs that meet within a pack of texts are answered there, and one of them is
    sent on, so a common passage costs a row for each pack, not for each text."""

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size = 0
        for part, sizes in text_parts(batches):
            token, content, row, start, end, inner = token_runs(*text_bytes(part), length)
            held.append([token, content, part.column("doc_id").to_numpy(zero_copy_only=False)[row], start, end, inner])
            size += int(sizes.sum())
            if size >= PACK_BYTES:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    def pack(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        token, content, doc, start, end, inner = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((content, token))
        token, content, doc, start, end, inner = (c[order] for c in (token, content, doc, start, end, inner))
        first, several, mixed = tied(token, content)
        look = mixed | (inner > 0)
        known = several | look
        rows = [(-1, b"".join(c[known].astype(token.dtype).tobytes() for c in (token, doc, start, end, look)))]
        part = ((token >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(part, np.arange(parts + 1))
        for k in np.flatnonzero(np.diff(edges)):
            own = np.flatnonzero(first[edges[k] : edges[k + 1]]) + edges[k]
            rows.append((int(k), b"".join(c[own].tobytes() for c in (token, content, doc, start, end))))
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["part", "runs"])

    def meet(rows: pa.Table) -> pa.Table:
        blobs = [np.frombuffer(b, np.int64) for b in rows.column("runs").to_pylist()]
        if rows.column("part")[0].as_py() < 0:
            token, doc, start, end, look = (np.concatenate(c) for c in zip(*(b.reshape(5, -1) for b in blobs)))
            return answers(token, doc, start, end, look > 0)
        token, content, doc, start, end = (np.concatenate(c) for c in zip(*(b.reshape(5, -1) for b in blobs)))
        order = np.lexsort((content, token))
        token, content, doc, start, end = (c[order] for c in (token, content, doc, start, end))
        _, several, mixed = tied(token, content)
        return answers(*(c[several] for c in (token, doc, start, end, mixed)))

    sent = texts.mapInArrow(packs, PACKED)
    spread = F.when(F.col("part") < 0, F.pmod(F.xxhash64("runs"), F.lit(parts))).otherwise(F.col("part"))
    return sent.groupBy(spread, F.col("part") < 0).applyInArrow(meet, ANSWERS)


def with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that hold any of the runs, with lists of where these start and end."""
    return texts.join(runs.groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")), "doc_id")


def repeated_suffixes(texts: DataFrame, runs: DataFrame, length: int, crowd: int) -> DataFrame:
    """Among the runs to look at, the suffixes (doc_id, first to last) whose first
    ``length`` bytes also start elsewhere."""
    look = runs.filter("look").distinct()
    crowded = look.groupBy("token").agg(F.sum(F.col("last") - F.col("first") + 1).alias("n")).filter(F.col("n") > crowd)
    apart = suffixes_by_content(with_runs(texts, look.join(crowded, "token", "left_semi")), length)
    return suffixes_by_token(with_runs(texts, look.join(crowded, "token", "left_anti")), length).unionAll(apart)


def suffixes_by_content(texts: DataFrame, length: int) -> DataFrame:
    """:func:`repeated_suffixes` of the texts' runs, each suffix dealt by a
    fingerprint of its content. Equal ones are merged before they are sent."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches):
            text, at = text_bytes(part)
            spans = byte_spans(text)
            for doc, base, stop, first, last in zip(part.column("doc_id").to_pylist(), at, at[1:], part.column("first").to_pylist(), part.column("last").to_pylist()):
                for a, b in zip(first, last):
                    if base + b + length > stop:  # a row that repeats the id of a longer text
                        continue
                    for start in range(a, b + 1, PART_BYTES):
                        place = np.arange(start, min(b + 1, start + PART_BYTES))
                        content = spans.hashes(base + place, base + place + length).view(np.int64)
                        same = np.full(len(place), doc), np.full(len(place), a)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (content, *same, place)], ["content", "doc_id", "run", "place"])

    found = texts.mapInArrow(suffixes, "content long, doc_id long, run long, place long")
    where = F.struct("doc_id", "place")
    again = found.groupBy("content").agg(F.min(where).alias("a"), F.max(where).alias("b")).filter("a != b").select("content")
    in_run = Window.partitionBy("doc_id", "run").orderBy("place")
    stretch = found.join(again, "content", "left_semi").withColumn("stretch", F.col("place") - F.dense_rank().over(in_run))
    return stretch.groupBy("doc_id", "run", "stretch").agg(F.min("place").alias("first"), F.max("place").alias("last")).select("doc_id", "first", "last")


def suffixes_by_token(texts: DataFrame, length: int) -> DataFrame:
    """:func:`repeated_suffixes` of the texts' runs, those of a token compared in one task."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches):
            text, at = text_bytes(part)
            spans, rows = byte_spans(text), []
            for doc, base, stop, first, last in zip(part.column("doc_id").to_pylist(), at, at[1:], part.column("first").to_pylist(), part.column("last").to_pylist()):
                for a, b in zip(first, last):
                    if base + b + length <= stop:  # else a row that repeats the id of a longer text
                        grams = np.arange(base + a, base + a + length - GRAM + 1)
                        token = int(spans.hashes(grams, grams + GRAM).min().view(np.int64))
                        rows.append((token, doc, a, text[base + a : base + b + length].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["token", "doc_id", "first", "content"])

    def compare(rows: pa.Table) -> pa.Table:
        doc, first = rows.column("doc_id").to_numpy(), rows.column("first").to_numpy()
        content = rows.column("content").to_pylist()
        size = np.array([len(c) for c in content])
        base = np.cumsum(size) - size
        count = size - length + 1
        run = np.repeat(np.arange(len(size)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        spans = byte_spans(np.frombuffer(b"".join(content), np.uint8))
        key = spans.hashes(base[run] + place, base[run] + place + length)
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        found = np.flatnonzero(again)
        cut = np.ones(len(found), bool)
        cut[1:] = (np.diff(found) > 1) | (run[found][1:] != run[found][:-1])
        starts = found[cut]
        ends = found[np.append(np.flatnonzero(cut)[1:], len(found)) - 1] if len(found) else found
        return pa.table([doc[run[starts]], first[run[starts]] + place[starts], first[run[ends]] + place[ends]], ["doc_id", "first", "last"])

    sent = texts.mapInArrow(contents, "token long, doc_id long, first long, content binary").dropDuplicates(["doc_id", "first", "content"])
    return sent.groupBy("token").applyInArrow(compare, "doc_id long, first long, last long")


def remove_repeats(docs: DataFrame, length: int = 200, keep_text: bool = False, crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts
    anywhere else in the corpus, the same document included.

    Takes doc_id and text; other columns are ignored, whatever their names.
    Strings never cross documents, may overlap, and are judged on the input.
    Returns, for each document, doc_id, n_bytes, n_removed, n_spans (removed runs
    of bytes) and kept_sha256, and with ``keep_text`` also what is left as kept, in
    bytes, since a cut may fall within a character. Null and empty texts have
    nothing to remove. An empty table gives an empty result. doc_id must name one
    document; rows that repeat one hold the same text. ``crowd`` bounds a task's
    work (see :data:`CROWD`), not the result."""
    spark = docs.sparkSession
    use_small_batches(spark)
    parts = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    folder = new_folder(spark, "repeats")
    repeated_runs(texts, length, parts).write.parquet(folder)
    runs = spark.read.parquet(folder)
    found = runs.filter(~F.col("look")).select("doc_id", "first", "last").unionAll(repeated_suffixes(texts, runs, length, crowd))
    places = found.distinct().groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, size in text_parts(batches):
            text, at = text_bytes(part)
            rows = []
            for n, base, first, last in zip(size.tolist(), at, part.column("first").to_pylist(), part.column("last").to_pylist()):
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, np.array(first or [], np.int64), 1)
                np.add.at(edge, np.array(last or [], np.int64) + length, -1)
                gone = np.cumsum(edge)[:n] > 0
                kept = text[base : base + n][~gone].tobytes()
                n_spans = int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]])[:n]))
                rows.append((n, int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    result = texts.join(places, "doc_id", "left").mapInArrow(cut, schema)
    return result if keep_text else result.drop("kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of 200 bytes or more that the corpus holds elsewhere, too?"""
    return remove_repeats(table(spark, tables_dir, "documents"))
