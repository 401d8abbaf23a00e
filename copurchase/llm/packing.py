"""Packing documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths reaches the driver; its size is the
sequence length, whatever the corpus holds. There, patterns of a few lengths
that fill a sequence are enumerated, non-negative least squares fits how often
to repeat each of them, and what rounding leaves over is packed by best fit.
The plan hands out ranges of ranks: the n-th piece of a length finds its
sequence and place by arithmetic, so no task sees more than its own rows."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from copurchase.llm.batches import text_parts, use_small_batches
from copurchase.llm.byte_pairs import byte_pairs, mapped_lexicon, share_lexicon
from copurchase.llm.lexicon import ragged
from copurchase.sources.storage import shared_folder
from copurchase.sources.tables import table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Lengths are grouped into this many classes while patterns are fitted.
CLASSES = 64

#: Documents in a fitted pattern at most. Best fit may add shorter ones.
PATTERN_SIZE = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Every document's ids and ``end_id``, cut after each ``capacity`` ids."""
    rules, lexicon = byte_pairs(tokenizer), share_lexicon(docs, tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = mapped_lexicon(lexicon)
        for part, _ in text_parts(batches):
            ids, at = rules.encode(*rules.prepare(part), words)
            size = np.diff(at) + 1
            own = np.full(int(size.sum()), end_id, "<u4")
            end = np.cumsum(size)
            own[ragged(end - size, size - 1)] = ids
            count = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(capacity, size[doc] - start)
            first = (end - size)[doc] + start
            sums = [zlib.crc32(own[a : a + n]) for a, n in zip(first.tolist(), length.tolist())]
            columns = [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def nonnegative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while active.any():
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (trial <= 0)
            if not below.any():
                x = trial
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


class LengthPlan:
    """Sequences as (lengths, repeats), made from how many pieces have each length."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.capacity = counts.astype(np.int64).copy(), capacity
        self.patterns: list[tuple[list[int], int]] = []
        if self.left[capacity]:
            self._emit([capacity], int(self.left[capacity]))
        self._fit()
        while (rest := np.flatnonzero(self.left)).size:
            self._emit(self._fill([int(rest[-1])]))

    def _emit(self, lengths: list[int], most: int | None = None) -> int:
        own, times = np.unique(lengths, return_counts=True)
        repeats = int(min(self.left[own] // times))
        repeats = min(repeats, most) if most else repeats
        self.left[own] -= repeats * times
        self.patterns.append((lengths, repeats))
        return repeats

    def _fill(self, lengths: list[int]) -> list[int]:
        """Add the two lengths that fill the room exactly, or else the longest that fits, and so on."""
        free = self.left.copy()
        np.subtract.at(free, lengths, 1)
        room = self.capacity - sum(lengths)
        while room > 0:
            if free[room] > 0:
                return [*lengths, room]
            one = np.arange(1, room // 2 + 1)
            pair = one[(free[one] > 0) & (free[room - one] > (2 * one == room))]
            fits = np.flatnonzero(free[: room + 1] > 0)
            if pair.size:
                return [*lengths, int(room - pair[-1]), int(pair[-1])]
            if not fits.size:
                break
            lengths = [*lengths, int(fits[-1])]
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        return lengths

    def _fit(self) -> None:
        """Repeat the patterns of few classes as the histogram of classes asks."""
        width = -(-self.capacity // CLASSES)
        kind = -(-np.arange(self.capacity + 1) // width)  # a length rounded up to whole classes
        most = self.capacity // width
        wanted = np.bincount(kind, weights=self.left, minlength=CLASSES + 1)
        used = [k for k in range(1, most) if wanted[k]]
        known = set(used)
        found = []
        for size in range(1, PATTERN_SIZE):
            for some in combinations_with_replacement(used, size):
                last = most - sum(some)
                if last >= some[-1] and last in known:
                    found.append((*some, last))
        if not found:
            return
        a = np.zeros((CLASSES + 1, len(found)))
        for column, pattern in enumerate(found):
            np.add.at(a[:, column], list(pattern), 1)
        repeats = np.floor(nonnegative_fit(a, wanted)).astype(int)
        for column in sorted(np.flatnonzero(repeats), key=lambda c: sorted(found[c], reverse=True), reverse=True):
            left = int(repeats[column])
            while left > 0:
                lengths: list[int] = []
                free = self.left.copy()
                for k in sorted(found[column], reverse=True)[:-1]:
                    own = np.flatnonzero((kind == k) & (free > 0))
                    if not own.size:
                        break
                    lengths.append(int(own[-1]))
                    free[own[-1]] -= 1
                lengths = self._fill(lengths)
                if sum(lengths) < self.capacity:  # not a full sequence: best fit does better later
                    break
                left -= self._emit(lengths, left)

    def slots(self) -> list[tuple[int, int, int, int, int]]:
        """(length, first rank, end rank, first sequence, offset): where pieces of a length go."""
        given, sequence, slots = np.zeros(self.capacity + 1, np.int64), 0, []
        for lengths, repeats in self.patterns:
            offset = 0
            for length in lengths:
                slots.append((length, int(given[length]), int(given[length]) + repeats, sequence, offset))
                given[length] += repeats
                offset += length
            sequence += repeats
        return slots


def ranked(pieces: DataFrame, parts: int) -> DataFrame:
    """Number the pieces of each length from 0. Parts of a length are numbered
    on their own and then moved up, so that a frequent length is no single task's."""
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(W.partitionBy("length").orderBy("part")) - F.col("count")
    within = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    firsts = sizes.select("length", "part", before.alias("first"))
    numbered = pieces.withColumn("within", within).join(firsts, ["length", "part"])
    return numbered.withColumn("rank", F.col("first") + F.col("within")).drop("part", "first", "within")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Put whole documents together into as few sequences of ``capacity`` tokens as patterns allow.

    Takes doc_id and text; other columns are ignored, whatever their names. A
    document is its ids and ``end_id``; null and empty texts are that id alone.
    Documents longer than a sequence are cut after each ``capacity`` ids. Returns
    one row for each piece: doc_id, piece, start and length within the document,
    ids_crc32, and its sequence_id and offset there. Repeated ids are documents
    of their own. An empty table gives an empty result."""
    spark = docs.sparkSession
    use_small_batches(spark)
    shared_folder(spark)
    pieces = token_pieces(docs, tokenizer, capacity, end_id).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n
    slots = spark.createDataFrame(LengthPlan(counts, capacity).slots(), "slot_length long, low long, high long, sequence long, offset long")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    # The plan's size depends on the sequence length only, so it can go to every task.
    placed = ranked(pieces, parts).join(F.broadcast(slots), own)
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which 2048-token training sequence, and where in it, does each document lie?"""
    return pack(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
