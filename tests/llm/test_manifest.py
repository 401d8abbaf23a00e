"""The manifest against one that hashes every level of whole lists."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from copurchase.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def way(tree, place):
    for nodes in tree[:-1]:
        yield place & 1, nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
        place >>= 1


def brute(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0], leaf(r))) for x in langs}
    trees = {x: levels([leaf(r) for r in own[x]]) for x in langs}
    top = levels([trees[x][-1][0] for x in langs])
    out = []
    for number, lang in enumerate(langs):
        for place, row in enumerate(own[lang]):
            beside = [*way(trees[lang], place), *way(top, number)]
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            node = leaf((*row[:3], row[3] + 1, row[4]) if changed else row)
            for left, other in beside:
                node = digest(other, node) if left else digest(node, other)
            out.append((row[0], leaf(row), trees[lang][-1][0], top[-1][0], [other for _, other in beside], node, node == top[-1][0]))
    return sorted(out)


def test_proofs_equal_hashing_whole_levels(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, rng.choice(["web", None, "é"]), rng.choice(["en", "en", "en", "de", None, ""]), rng.choice([None, i, 5]), rng.choice([None, "", "text", "x" * 1000]), 1) for i in range(-30, 170)]
    rows += [(500, "s", "one", 1, "alone", 1)] + [(600, "s", "en", 1, "copy", 1)] * 20 + [(601, "s", "en", i, "one id", 1) for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    length = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    want = brute(rows)
    assert any(r[-1] for r in want) and not all(r[-1] for r in want)
    for depth in (12, 2):  # one block for each language, and blocks upon blocks
        monkeypatch.setattr(manifest, "LEVELS", depth)
        assert sorted(tuple(r) for r in manifest.manifest(docs, {"n_chars": length}).collect()) == want
    assert manifest.manifest(docs.limit(0)).count() == 0


def test_a_version_shares_all_but_the_changed_path():
    leaves = [digest(str(i)) for i in range(21)]
    tree = manifest.Tree(leaves)
    before = [list(nodes) for nodes in tree.levels]
    for place in range(21):
        assert tree.changed(place, "new") == levels([*leaves[:place], "new", *leaves[place + 1 :]])[-1][0]
        assert tree.changed(place, leaves[place]) == tree.top
    assert tree.levels == before
