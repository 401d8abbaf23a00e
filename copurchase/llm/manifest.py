"""A manifest of a dataset as a tree of hashes, with a proof for every document.

Documents are the leaves, ordered by id within their language. Every two nodes
that follow each other become their hash, until one is left for each language;
these are joined the same way. Tasks work on aligned blocks of leaves, whose tops
are the leaves of the next, smaller table, and so on to the root.

A block's tree is never rebuilt. A document that was found changed makes a new
version of it, which copies the nodes above that leaf and shares all others. The
version's top goes on through the versions of the blocks above."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.operators.numbering import numbered
from copurchase.sources.storage import stored
from copurchase.sources.tables import table

#: Levels of a block: it has up to 2 ** LEVELS leaves.
LEVELS = 12

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class Tree:
    """The hashes of one block, level by level from the leaves. It ends with one
    node, or after ``levels`` levels where other blocks stand beside it."""

    def __init__(self, leaves: list[str], levels: int = 0):
        self.levels = [leaves]
        while len(nodes := self.levels[-1]) > 1 or len(self.levels) <= levels:
            self.levels.append([joined(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, place: int) -> list[str]:
        """The node beside each one from a leaf to the top; '' for a lone node."""
        beside = [(nodes, (place >> level) ^ 1) for level, nodes in enumerate(self.levels[:-1])]
        return [nodes[i] if i < len(nodes) else "" for nodes, i in beside]

    def changed(self, place: int, leaf: str) -> str:
        """The top of the version in which one leaf is another. An equal leaf
        copies nothing."""
        return self.top if leaf == self.levels[0][place] else climbed(leaf, place, self.siblings(place))


def climbed(node: str, place: int, siblings: Iterable[str]) -> str:
    """Copy the nodes above one: each is the hash of the copy below and the node
    that it shares with the other versions."""
    for beside in siblings:
        node = joined(beside, node) if place & 1 else joined(node, beside)
        place >>= 1
    return node


def leaf(values: Mapping[str, Column]) -> Column:
    """A document's hash. Each value stands behind its length, so that no two
    documents give the same bytes; null is a dash."""
    text = [values[f].cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", LEVELS)).groupBy("tree", "block")


def block_paths(nodes: DataFrame) -> DataFrame:
    """For each block of the nodes (``tree, place, digest``), the way from its
    top to that of its tree: ``tree, block, several, above, top``. ``above`` has
    the siblings on the way, ``several`` is true if the tree has other blocks."""

    def top(block: pa.Table) -> pa.Table:
        tree = Tree(block.sort_by("place").column("digest").to_pylist())
        rest = {"digest": [tree.top], "height": pa.array([len(tree.levels) - 1], pa.int32())}
        return block.select(["tree", "block"]).slice(0, 1).append_column("digest", [rest["digest"]]).append_column("height", [rest["height"]])

    tops = stored(_blocks(nodes).applyInArrow(top, "tree string, block long, digest string, height int"), "block-tops")
    tops = tops.join(tops.groupBy("tree").agg((F.count("*") > 1).alias("several")), "tree")
    if tops.where("several").isEmpty():
        return tops.select("tree", "block", "several", F.array().cast("array<string>").alias("above"), F.col("digest").alias("top"))
    # The last block of several may be low; it rises alone to the others' height.
    missing = F.when(F.col("several") & (F.col("height") < LEVELS), F.sequence("height", F.lit(LEVELS - 1))).otherwise(F.array().cast("array<int>"))
    raised = stored(tops.select("tree", F.col("block").alias("place"), F.aggregate(missing, F.col("digest"), lambda d, _: F.sha2(d, 256)).alias("digest"), "several"), "block-tops")

    def paths(block: pa.Table, way: pa.Table) -> pa.Table:
        block, way = block.sort_by("place"), way.to_pylist()[0]
        tree = Tree(block.column("digest").to_pylist(), LEVELS if way["several"] else 0)
        above = [tree.siblings(i) + way["above"] for i in range(len(block))]
        out = {"tree": block.column("tree"), "block": block.column("place"), "several": block.column("several")}
        return pa.table(out | {"above": pa.array(above, pa.list_(pa.string())), "top": pa.array([way["top"]] * len(block), pa.string())})

    ways = block_paths(raised.select("tree", "place", "digest"))
    found = _blocks(raised).cogroup(ways.groupBy("tree", "block"))
    return stored(found.applyInArrow(paths, "tree string, block long, several boolean, above array<string>, top string"), "block-paths")


def manifest(docs: DataFrame, found: Mapping[str, Column] | None = None) -> DataFrame:
    """Each document's place in the manifest, its proof, and whether it still fits.

    Takes doc_id, source, lang, n_chars and text. ``found`` gives the values that
    are seen now, for columns that may have changed since. Returns ``doc_id,
    leaf, subroot`` (the language's top), ``root, proof`` (the siblings from leaf
    to root, '' where there is none), ``folded_root`` (the root of the version
    with the document as found) and ``verified``, whether that is the root.

    Any value may be null; null is a language of its own and comes first. Rows
    with one id are leaves of their own, ordered by hash; equal rows are verified
    alike. Other columns are ignored, whatever their names. An empty table gives
    an empty result."""
    values = {f: F.col(f) for f in FIELDS}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long"),
        leaf(values).alias("leaf"),
        leaf(values | dict(found or {})).alias("found"),
        F.rand(1).alias("tie"),  # keeps very many equal rows from one range
    )
    leaves = numbered(leaves, ["doc_id", "leaf", "tie"], within=["tree"]).withColumn("place", F.col("rank") - 1)
    leaves = stored(leaves.drop("tie", "rank"), "leaves")
    ways = block_paths(leaves.select("tree", "place", F.col("leaf").alias("digest")))

    subroots = numbered(ways.select("tree", "top").distinct(), ["tree"]).select(F.lit("").alias("tree"), (F.col("rank") - 1).alias("place"), F.col("top").alias("digest"), F.col("tree").alias("own"))
    subroots = stored(subroots, "subroots")

    def root(block: pa.Table, way: pa.Table) -> pa.Table:
        block, way = block.sort_by("place"), way.to_pylist()[0]
        tree = Tree(block.column("digest").to_pylist(), LEVELS if way["several"] else 0)
        last = [tree.siblings(i) + way["above"] for i in range(len(block))]
        return pa.table({"tree": block.column("own"), "last": pa.array(last, pa.list_(pa.string())), "number": block.column("place"), "root": pa.array([way["top"]] * len(block), pa.string())})

    upper = _blocks(subroots).cogroup(block_paths(subroots.drop("own")).groupBy("tree", "block"))
    ways = ways.join(upper.applyInArrow(root, "tree string, last array<string>, number long, root string"), "tree")

    def proofs(block: pa.Table, way: pa.Table) -> pa.Table:
        block, way = block.sort_by("place"), way.to_pylist()[0]
        tree = Tree(block.column("leaf").to_pylist(), LEVELS if way["several"] else 0)
        proof, folded = [], []
        for place, (own, seen) in enumerate(zip(tree.levels[0], block.column("found").to_pylist())):
            proof.append(tree.siblings(place) + way["above"] + way["last"])
            version = way["root"]
            if seen != own:
                version = climbed(tree.changed(place, seen), way["block"], way["above"])
                version = climbed(version, way["number"], way["last"])
            folded.append(version)
        same = {"subroot": way["top"], "root": way["root"]}
        out = {"doc_id": block.column("doc_id"), "leaf": block.column("leaf")} | {k: pa.array([v] * len(block), pa.string()) for k, v in same.items()}
        return pa.table(out | {"proof": pa.array(proof, pa.list_(pa.string())), "folded_root": pa.array(folded, pa.string())})

    proved = _blocks(leaves).cogroup(ways.groupBy("tree", "block"))
    schema = "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string"
    return proved.applyInArrow(proofs, schema).withColumn("verified", F.col("folded_root") == F.col("root"))


def tampered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the manifest tell which documents' lengths were changed? One in seven,
    by a checksum of the id, is taken to be a character longer than it was."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    length = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proved = manifest(table(spark, tables_dir, "documents"), {"n_chars": length})
    digest = F.sha2(F.array_join("proof", ""), 256)
    return proved.select("doc_id", "leaf", "subroot", "root", digest.alias("proof_sha256"), "folded_root", "verified")
