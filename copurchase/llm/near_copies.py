"""Exact join of documents whose shingle sets are alike, by vertical partitioning.

Shingles are ordered by their hashes, and the order is cut into fragments. Each
fragment holds its shingles of all documents, packed as numbers, and counts
overlaps on its own; sums over the fragments give a document's or a pair's
overlap.

1. Equal sets become one. A first pass looks at the start of each set only: two
   sets that are alike share a known number of shingles there. Sets without
   enough shared shingles have no partner, which settles most of a corpus.
2. Each remaining set is given its leader, the first-ranked set with which it
   shares most. A large group of near copies has one leader, and is compared in
   square blocks that return no more links than they have members.
3. Pairs under different leaders are counted at the starts of the sets, now with
   rare shingles first, so that a passage in many documents makes few pairs. Pairs
   that may be alike are compared in full."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.batches import text_bytes, text_parts, use_small_batches
from copurchase.llm.components import connected_components, spanning, stored
from copurchase.llm.shingles import mixed, shingle_sets
from copurchase.sources.tables import table

#: Bytes of text whose shingles are packed together.
PACK_BYTES = 16 << 20

#: Sets on each side of a block of comparisons.
BLOCK = 512

#: Shingles of a set, the first by hash, that choose its leader.
VOTES = 24

#: Classes of shingles, as a power of two, whose frequencies order the shingles.
CLASS_BITS = 18

PACKED = "fragment int, sets binary, shingles binary"


def least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``n`` must share with any set alike."""
    return -(-n * percent // 100)


def least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that two sets alike share at their starts (see ``start_length``),
    if the smaller one has ``n``."""
    return -(-least_overlap(n, percent) // 12)


def start_length(n: np.ndarray, percent: int) -> np.ndarray:
    return np.minimum(n, n - least_overlap(n, percent) + least_shared(n, percent))


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def packed(sets: np.ndarray, shingles: np.ndarray, fragments: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Rows of PACKED: shingles by fragment, with the sets that hold them. Starts of
    sets lie low in the hash order, so another hash spreads them evenly."""
    shingles = mixed(shingles)
    part = ((shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(fragments + 1))
    for fragment in np.flatnonzero(np.diff(edges)):
        own = order[edges[fragment] : edges[fragment + 1]]
        yield int(fragment), sets[own].tobytes(), shingles[own].tobytes()


def unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A fragment's sets and shingles, sorted by shingle, each pair once."""
    sets = np.frombuffer(b"".join(rows.column("sets").to_pylist()), np.int64)
    shingles = np.frombuffer(b"".join(rows.column("shingles").to_pylist()), np.uint64)
    order = np.lexsort((sets, shingles))
    sets, shingles = sets[order], shingles[order]
    new = np.ones(len(sets), bool)
    new[1:] = (np.diff(shingles) != 0) | (np.diff(sets) != 0)
    return sets[new], shingles[new]


def summed(keys: list[np.ndarray], counts: np.ndarray | None = None) -> list[np.ndarray]:
    """Distinct rows of the key columns, and how often each occurs or the sum of ``counts``."""
    if not len(keys[0]):
        return [*keys, np.zeros(0, np.int64)]
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.flatnonzero(np.concatenate([[True], np.any([np.diff(k) != 0 for k in keys], axis=0)]))
    counts = np.ones(len(order), np.int64) if counts is None else counts[order]
    return [*(k[new] for k in keys), np.add.reduceat(counts, new)]


def records(names: list[str], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def shingle_counts(texts: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id of each row of doc_id and text."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches):
            sets = shingle_sets(*text_bytes(part))
            yield records(["doc_id", "n_shingles", "set_id"], [part.column("doc_id"), np.array([len(s) for s in sets], np.int64), np.array([set_id(s) for s in sets], np.int64)])

    return texts.mapInArrow(counts, "doc_id long, n_shingles long, set_id long")


def shared_at_start(texts: DataFrame, fragments: int, percent: int) -> DataFrame:
    """How many shingles at the start of each set some other set has there too
    (at least that many): set_id, shared. Within a pack of texts a shingle of
    several sets is counted at once and sent on for one of them, so a common
    shingle costs a row for each pack, not for each document."""

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        held = 0
        for part, size in text_parts(batches):
            for s in shingle_sets(*text_bytes(part)):
                if len(s):
                    own[set_id(s)] = s[: start_length(len(s), percent)].copy()
            held += int(size.sum())
            if held >= PACK_BYTES:
                yield pack(own)
                own, held = {}, 0
        if own:
            yield pack(own)

    def pack(own: dict[int, np.ndarray]) -> pa.RecordBatch:
        sets = np.repeat(np.array(list(own), np.int64), [len(s) for s in own.values()])
        shingles = np.concatenate([*own.values(), np.zeros(0, np.uint64)])
        order = np.argsort(shingles)
        sets, shingles = sets[order], shingles[order]
        again = np.concatenate([[False], shingles[1:] == shingles[:-1]])[: len(sets)]
        common = again | np.concatenate([again[1:], [False]])[: len(sets)]
        known, counts = np.unique(sets[common], return_counts=True)
        rows = [(-1, known.tobytes(), counts.astype(np.uint64).tobytes()), *packed(sets[~again], shingles[~again], fragments)]
        return records(["fragment", "sets", "shingles"], [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))])

    def shared(rows: pa.Table) -> pa.Table:
        if rows.column("fragment")[0].as_py() < 0:
            known = np.frombuffer(b"".join(rows.column("sets").to_pylist()), np.int64)
            counts = np.frombuffer(b"".join(rows.column("shingles").to_pylist()), np.uint64).astype(np.int64)
            return pa.table(summed([known], counts), ["set_id", "shared"])
        sets, shingles = unpacked(rows)
        same = shingles[1:] == shingles[:-1]
        common = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        return pa.table(summed([sets[common]]), ["set_id", "shared"])

    packs = texts.mapInArrow(starts, PACKED)
    # The counts made at once are spread like fragments, not gathered under -1.
    spread = F.when(F.col("fragment") < 0, F.pmod(F.xxhash64("sets"), F.lit(fragments))).otherwise(F.col("fragment"))
    counts = packs.groupBy(spread, F.col("fragment") < 0).applyInArrow(shared, "set_id long, shared long")
    return counts.groupBy("set_id").agg(F.sum("shared").alias("shared"))


def leaders(sets: DataFrame, fragments: int) -> DataFrame:
    """For each set (set_id, shingles) the set that leads most of its first
    shingles: the first by a hash of the ids among all that hold the shingle. A
    leader that has one itself passes its sets on, so that a large group of near
    copies gets few. Leaders decide how pairs are compared, never whether."""

    def fragment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(s, np.uint64, count=min(VOTES, len(s) // 8)) for s in batch.column("shingles").to_pylist()]
            if own:
                ids = np.repeat(batch.column("set_id").to_numpy(), [len(s) for s in own])
                rows = packed(ids, np.concatenate(own), fragments)
                yield records(["fragment", "sets", "shingles"], [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))])

    def votes(rows: pa.Table) -> pa.Table:
        sets, shingles = unpacked(rows)
        rank = mixed(sets.view(np.uint64))
        order = np.lexsort((rank, shingles))
        sets, shingles = sets[order], shingles[order]
        first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
        leader = sets[np.flatnonzero(first)[np.cumsum(first) - 1]]
        alone = first & np.concatenate([first[1:], [True]])
        return pa.table(summed([sets[~alone], leader[~alone]]), ["set_id", "leader", "votes"])

    counts = sets.select("set_id", "shingles").mapInArrow(fragment_rows, PACKED).groupBy("fragment").applyInArrow(votes, "set_id long, leader long, votes long")
    total = counts.groupBy("set_id", "leader").agg(F.sum("votes").alias("votes"))
    led = stored(total.groupBy("set_id").agg(F.max_by("leader", F.struct("votes", "leader")).alias("leader")))
    for _ in range(3):
        above = led.toDF("leader", "above")
        led = stored(led.join(above, "leader", "left").select("set_id", F.coalesce("above", "leader").alias("leader")))
    return led


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of every set in ``a`` with every set in ``b``."""
    shingles = np.concatenate([*a, *b])
    own = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in [*a, *b]])
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    own, total = own[common], np.zeros((len(a), len(b)), np.float32)
    order = np.argsort(column, kind="stable")
    own, column = own[order], column[order]
    for start in range(0, (int(column[-1]) + 1) if len(column) else 0, 4096):  # bounded memory
        x, y = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(a) + len(b), 4096), np.float32)
        held[own[x:y], column[x:y] - start] = 1
        total += held[: len(a)] @ held[len(a) :].T
    return total.astype(np.int64)


def links_under_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between sets with the same leader, as many as connect them.
    Large groups are cut into chunks, and each pair of chunks is a task's block."""
    sizes = sets.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"), F.count("*").alias("members")).filter("members > 1")
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    spread = sets.join(sizes, "leader").withColumn("chunk", chunk).withColumn("other", other)
    blocks = spread.select("leader", "set_id", "shingles", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows.column("set_id").to_numpy()
        own = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        size = np.array([len(s) for s in own])
        chunk = rows.column("chunk").to_numpy()
        low, high = np.flatnonzero(chunk == rows.column("low")[0].as_py()), np.flatnonzero(chunk == rows.column("high")[0].as_py())
        if not len(low) or not len(high):
            return pa.table([np.zeros(0, np.int64)] * 2, ["a", "b"])
        shared = overlaps([own[i] for i in low], [own[i] for i in high])
        alike = 100 * shared >= percent * (size[low][:, None] + size[high][None, :] - shared)
        i, j = np.nonzero(alike)
        kept = spanning(np.column_stack([low[i], high[j]]), len(ids))
        pairs = np.array(kept, np.int64).reshape(-1, 2)
        return pa.table([ids[pairs[:, 0]], ids[pairs[:, 1]]], ["a", "b"])

    return blocks.groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long")


def class_of(shingles: np.ndarray) -> np.ndarray:
    return (mixed(shingles) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def class_ranks(sets: DataFrame) -> np.ndarray:
    """The place of each class of shingles when the rarest come first. A class is a
    range of hashes, so this table has the same size for every corpus."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            total += np.bincount(class_of(own), minlength=len(total))
        used = np.flatnonzero(total)
        yield records(["class", "n"], [used, total[used]])

    found = sets.select("shingles").mapInArrow(counts, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << CLASS_BITS, np.int64)
    total[found.column("class").to_numpy()] = found.column("n").to_numpy()
    ranks = np.empty(len(total), np.int32)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.int32)
    return ranks


def links_across_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between sets with different leaders."""
    ranks = class_ranks(sets)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, leader, own in zip(*(batch.column(c).to_pylist() for c in ("set_id", "leader", "shingles"))):
                own = np.frombuffer(own, np.uint64)
                rare_first = np.argsort(ranks[class_of(own)], kind="stable")
                start = own[rare_first[: start_length(len(own), percent)]].view(np.int64)
                n = len(start)
                yield records(["shingle", "set_id", "leader", "n"], [start, np.full(n, id_), np.full(n, leader), np.full(n, len(own))])

    rows = sets.select("set_id", "leader", "shingles").mapInArrow(starts, "shingle long, set_id long, leader long, n long")
    several = rows.groupBy("shingle").agg(F.min("leader").alias("x"), F.max("leader").alias("y")).filter("x != y").select("shingle")
    open_ = rows.join(several, "shingle", "left_semi")
    a, b = open_.alias("a"), open_.alias("b")
    alike = (F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.leader") != F.col("b.leader"))
    alike &= (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & alike)
    pairs = pairs.groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).agg(F.count("*").alias("shared"), F.min(F.least("a.n", "b.n")).alias("n"))
    enough = F.ceil(F.ceil(F.col("n") * percent / 100) / 12)
    full = sets.select("set_id", "shingles")
    pairs = pairs.filter(F.col("shared") >= enough).join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Join documents whose sets of five-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more, and name each group of linked documents.

    Takes doc_id and text; other columns are ignored, whatever their names.
    Returns, for each input row, doc_id, n_shingles (the set's size) and
    component_id, the smallest doc_id reachable by links, itself included. A-Z
    are read in lower case. A text of fewer than five words is one shingle; null,
    empty and blank texts have none and link with nothing. Rows that repeat a
    doc_id are compared like any others. An empty table gives an empty result."""
    spark = docs.sparkSession
    use_small_batches(spark)
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    counted = stored(shingle_counts(texts))
    sets = counted.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    smaller = F.ceil(F.col("n") * percent / 100)
    possible = sets.join(shared_at_start(texts, fragments, percent), "set_id").filter(F.col("shared") >= F.ceil(F.ceil(smaller * percent / 100) / 12))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches):
            own = shingle_sets(*text_bytes(part))
            yield records(["set_id", "shingles"], [np.array([set_id(s) for s in own], np.int64), pa.array([s.tobytes() for s in own], pa.binary())])

    # Repeated ids may bring in texts of other sets; those are kept once, too.
    own = texts.join(possible.select("doc_id"), "doc_id", "left_semi").mapInArrow(full_sets, "set_id long, shingles binary")
    own = stored(own.dropDuplicates(["set_id"]))
    led = own.join(leaders(own, fragments), "set_id", "left").withColumn("leader", F.coalesce("leader", "set_id"))
    led = stored(led)
    links = links_under_leaders(led, percent).unionAll(links_across_leaders(led, percent))
    groups = connected_components(links).toDF("set_id", "group")
    grouped = counted.join(groups, "set_id", "left")
    # Texts without shingles are groups of their own; equal sets are one group, linked or not.
    kind = F.when(F.col("n_shingles") == 0, 0).when(F.col("group").isNull(), 1).otherwise(2)
    key = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("group", "set_id"))
    grouped = grouped.select("doc_id", "n_shingles", kind.alias("kind"), key.alias("key"))
    first = grouped.groupBy("kind", "key").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, ["kind", "key"]).select("doc_id", "n_shingles", "component_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return near_copies(table(spark, tables_dir, "documents"))
