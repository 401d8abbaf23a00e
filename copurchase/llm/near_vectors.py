"""Exact join of near-equal embedding vectors, by a pigeonhole over subspaces.

Two unit vectors with a cosine of t or more are at a squared distance of at most
2 - 2 t. A rotation spreads it evenly, and the coordinates are split into subspaces
with budgets in proportion. At least one subspace keeps within its own budget, so a
range join of each finds every pair, and only those pairs are verified in full.

Equal vectors are compared once and counted as often as they occur. The others are
packed into blocks of bounded size, which are written once. Tasks read the two blocks
that they compare from there, so what is written grows with the number of vectors,
while the comparisons grow with its square."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.components import connected_components, stored
from copurchase.sources.tables import table

#: Subspaces that vectors are split into, at most.
SUBSPACES = 2

#: Bytes of vectors in a block, and its rows that are compared at a time.
BLOCK_BYTES = 1 << 21
ROWS = 128

VECTOR_NAMES = ["vec_id", "size", "content", "vector"]
BLOCK_NAMES = ["size", "first", "ids", "copies", "vectors"]


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """The same random rotation for all vectors of a length."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def subspaces(size: int, budget: float) -> list[tuple[slice, float]]:
    """The coordinates of each subspace and its share of the squared distance."""
    edges = np.linspace(0, size, min(SUBSPACES, size) + 1).astype(int)
    return [(slice(a, b), budget * (b - a) / size) for a, b in zip(edges[:-1], edges[1:])]


def usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and values of the vectors that can link, by length."""
    column = batch.column("embedding")
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten()
    kind = np.float32 if pa.types.is_float32(values.type) else np.float64
    values = values.cast(pa.from_numpy_dtype(kind)).to_numpy(zero_copy_only=False)  # nulls become NaN
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == size)
        rows = values[starts[places][:, None] + np.arange(size)]
        with np.errstate(over="ignore"):
            norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
        good = np.isfinite(norms) & (norms > 0)
        yield places[good], rows[good]


def readable(vectors: DataFrame) -> DataFrame:
    """Each vector as bytes, with its length and a digest; null if it can't link."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = np.ones(batch.num_rows, bool)
            for places, rows in usable(batch):
                rest[places] = False
                data = [row.tobytes() for row in rows]
                digests = [blake2b(d, digest_size=16).digest() for d in data]
                sizes = np.full(len(places), rows.shape[1], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(places)), pa.array(sizes), pa.array(digests, pa.binary()), pa.array(data, pa.binary())], VECTOR_NAMES
                )
            others = batch.column("vec_id").filter(pa.array(rest))
            yield pa.RecordBatch.from_arrays([others, *[pa.nulls(len(others), t) for t in (pa.int32(), pa.binary(), pa.binary())]], VECTOR_NAMES)

    return vectors.mapInArrow(read, "vec_id long, size int, content binary, vector binary")


def packed(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors of one length, with their ids and numbers of copies."""

    def block(size: int, rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ids, copies, vectors = zip(*rows)
        values = [size, ids[0], np.array(ids, np.int64).tobytes(), np.array(copies, np.int64).tobytes(), b"".join(vectors)]
        kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], BLOCK_NAMES)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, int, bytes]]] = {}
        for batch in batches:
            for size, *row in zip(*[batch.column(c).to_pylist() for c in ("size", "vec_id", "copies", "vector")]):
                rows = waiting.setdefault(size, [])
                rows.append(tuple(row))
                if len(rows) * len(row[-1]) >= BLOCK_BYTES:
                    yield block(size, waiting.pop(size))
        for size, rows in waiting.items():
            yield block(size, rows)

    return vectors.mapInArrow(blocks, "size int, first long, ids binary, copies binary, vectors binary")


class Side:
    """The vectors of a block, as they are and rotated for each subspace."""

    def __init__(self, size: int, ids: bytes, copies: bytes, vectors: bytes, budget: float):
        self.ids, self.copies = np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64)
        self.raw = np.frombuffer(vectors, np.float64 if len(vectors) == 8 * size * len(self.ids) else np.float32).reshape(-1, size).astype(np.float64)
        self.norms = np.sqrt((self.raw**2).sum(axis=1))
        turned = (self.raw / self.norms[:, None]) @ rotation(size)
        self.parts = []
        for columns, _ in subspaces(size, budget):
            own = turned[:, columns]
            half, one = (own**2).sum(axis=1, keepdims=True) / 2, np.ones((len(own), 1))
            # The product of a left and a right row is minus half their squared distance.
            self.parts.append((np.hstack([own, -half, one]).astype(np.float32), np.hstack([own, one, -half]).astype(np.float32).T.copy()))


def linked(left: Side, right: Side, least_cosine: float, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the linked vectors of two blocks, some rows at a time."""
    size = left.raw.shape[1]
    slack = (size + 8) * 2.0**-22  # more than the rounding of single precision
    least = [np.float32(-share / 2 - slack) for _, share in subspaces(size, budget)]
    for start in range(0, len(left.ids), ROWS):
        near = None
        for (rows, _), (_, columns), limit in zip(left.parts, right.parts, least):
            within = rows[start : start + ROWS] @ columns >= limit
            near = within if near is None else np.logical_or(near, within, out=near)
        if near.any():
            i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            cosines = left.raw[start + i] @ right.raw[j].T / (left.norms[start + i][:, None] * right.norms[j])
            a, b = np.nonzero((cosines >= least_cosine) & near[np.ix_(i, j)])
            yield start + i[a], j[b]


def merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give all places that links connect the smallest label among them."""
    while True:
        apart = labels[i] != labels[j]
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        a, b = labels[i], labels[j]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_vectors(blocks: DataFrame, least_cosine: float) -> DataFrame:
    """Rows of a, b, n for each linked vector of each two blocks: the vector, one that
    it reaches by links between them, and how many vectors it links with there."""
    budget = 2 - 2 * least_cosine
    left, right = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in BLOCK_NAMES]) for side in "lr")
    # Each two blocks meet once, half of them in either order, so that tasks get equal shares.
    odd = F.hash("l_first").bitwiseXOR(F.hash("r_first")).bitwiseAND(F.lit(1)) == 1
    once = (F.col("l_first") == F.col("r_first")) | ((F.col("l_first") < F.col("r_first")) == odd)
    pairs = left.join(right.hint("shuffle_replicate_nl"), (F.col("l_size") == F.col("r_size")) & once)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, side = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                size, first, other = (batch.column(c)[row].as_py() for c in ("l_size", "l_first", "r_first"))
                one, two = ([batch.column(f"{s}_{c}")[row].as_py() for c in BLOCK_NAMES[2:]] for s in "lr")
                if key != first:
                    key, side = first, Side(size, *one, budget)
                same = first == other
                guest = side if same else Side(size, *two, budget)
                n, ids = len(side.ids), side.ids if same else np.concatenate([side.ids, guest.ids])
                count, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
                for i, j in linked(side, guest, least_cosine, budget):
                    if same:
                        i, j = i[i < j], j[i < j]
                    at = j if same else j + n
                    np.add.at(count, i, guest.copies[j])
                    np.add.at(count, at, side.copies[i])
                    merge(labels, i, at)
                some = np.flatnonzero(count)
                if len(some):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[labels[some]]), pa.array(count[some])], ["a", "b", "n"])

    return pairs.mapInArrow(compare, "a long, b long, n long")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is ``least_cosine`` or more.

    Takes vec_id and embedding; other columns are ignored, whatever their names.
    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, itself included) and kept (whether it is
    that vector). Vectors that are null, empty or zero, or hold nulls or values
    that are not finite, link with nothing, nor do vectors of different lengths.
    A repeated vec_id counts once. An empty table gives an empty result."""
    given = readable(vectors.select(F.col("vec_id").cast("long"), "embedding"))
    own = stored(given.groupBy("vec_id").agg(F.min("content").alias("content")))
    groups = own.filter("content is not null").groupBy("content").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = stored(
        own.join(groups.filter("copies > 1"), "content", "left").select(
            "vec_id", "content", F.coalesce("first", "vec_id").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies")
        )
    )
    firsts = members.filter("vec_id = first and content is not null").select("vec_id", "content", "copies")
    blocks = stored(packed(given.join(firsts, ["vec_id", "content"]).dropDuplicates(["vec_id"])))
    found = stored(link_vectors(blocks, least_cosine).groupBy("a", "b").agg(F.sum("n").alias("n")))
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    components = connected_components(found.select("a", "b")).toDF("first", "component")
    joined = members.join(counts, "first", "left").join(components, "first", "left")
    component = F.coalesce("component", "first")
    links = F.coalesce("n", F.lit(0)) + F.col("copies") - 1
    return joined.select("vec_id", links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are near-equal, and which one stands for each group?"""
    return near_vectors(table(spark, tables_dir, "embeddings"))
