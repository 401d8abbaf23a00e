"""The best documents for each of many queries, ranked by their common terms.

Queries and documents are each sorted into a hierarchy of groups. A group of
documents keeps, for every term, the highest value that one of them has; a group
of queries keeps the terms of all. Together they bound every score between the
two groups. Where the bound is below the weakest result that any of the queries
still holds, the whole batch is left out, and nothing that could rank is lost."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.batches import text_bytes, text_parts, use_small_batches
from copurchase.llm.lexicon import LONGEST, Lexicon, ragged
from copurchase.operators.recommend import rank_top
from copurchase.sources.storage import stored
from copurchase.sources.tables import table

#: Letters and digits of ASCII, and all bytes of other characters.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_IN_TERM = np.array([bool(TERM.match(bytes([b]))) for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Distinct terms of the queries that are searched for together.
BLOCK_TERMS = 20_000

#: Documents are searched in batches of about this many values, absent terms included.
BATCH_VALUES = 1 << 21

RESULT = "item_id long, rank int, doc_id long, score long"

#: Groups that make up a group of the next level.
FAN = 8


def terms(text: str | None) -> set[bytes]:
    """The distinct terms of a text, A-Z in lower case."""
    return {t.lower() for t in TERM.findall((text or "").encode())}


class Terms:
    """Finds a block's terms in texts: short ones by lexicon, longer ones by table."""

    def __init__(self, words: list[bytes]):
        short = [w for w in words if len(w) <= LONGEST]
        self.order = np.array([k for k, w in enumerate(words) if len(w) <= LONGEST], np.int64)
        self.lexicon, self.long = Lexicon.build(short), {w: k for k, w in enumerate(words) if len(w) > LONGEST}

    def find(self, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number among the block's terms, or -1, and where each text's words start."""
        inside = np.zeros(len(text) + 1, bool)
        inside[:-1] = _IN_TERM[text]
        edge = np.zeros(len(text) + 1, bool)
        edge[at] = True
        starts = np.flatnonzero(inside[:-1] & (edge[:-1] | ~np.concatenate([[False], inside[:-2]])))
        ends = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
        text = _LOWER[text]
        place = self.lexicon.find(text, starts, ends)
        found = np.where(place >= 0, self.order[place] if len(self.order) else -1, -1)
        for k in np.flatnonzero(ends - starts > LONGEST) if self.long else ():
            found[k] = self.long.get(text[starts[k] : ends[k]].tobytes(), -1)
        return found, np.searchsorted(starts, at)


def term_counts(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """How often documents hold each of the words: ``doc_id, n`` (all their
    terms, repeats included), ``term`` (numbers of words), ``tf``. Documents
    without any term are left out."""
    known = Terms(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches):
            found, first = known.find(*text_bytes(part))
            n = np.diff(first)
            own = np.flatnonzero(found >= 0)
            pairs, tf = np.unique(np.repeat(np.arange(len(n)), n)[own] * len(words) + found[own], return_counts=True)
            at = pa.array(np.searchsorted(pairs, np.arange(len(n) + 1) * max(1, len(words))), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(values, pa.int32())) for values in (pairs % max(1, len(words)), tf)]
            batch = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "term", "tf"])
            yield batch.filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, term array<int>, tf array<int>")


class Best:
    """The best documents so far of each query."""

    def __init__(self, queries: int, k: int):
        self.score, self.doc = np.zeros((queries, k), np.int64), np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: int, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.append(self.score[query], score), np.append(self.doc[query], doc)
        first = np.lexsort((doc, -score))[: self.score.shape[1]]
        self.score[query], self.doc[query] = score[first], doc[first]


class QueryTree:
    """Groups of queries, level by level from single ones to one group of all.
    Each group is the range of its queries and the terms of any of them."""

    def __init__(self, queries: list[np.ndarray]):
        self.levels = [[(i, i + 1, q) for i, q in enumerate(queries)]]
        while len(groups := self.levels[-1]) > 1:
            parts = [groups[i : i + FAN] for i in range(0, len(groups), FAN)]
            self.levels.append([(p[0][0], p[-1][1], np.unique(np.concatenate([g[2] for g in p]))) for p in parts])


def search_batch(tree: QueryTree, weight: np.ndarray, values: np.ndarray, docs: np.ndarray, best: Best) -> int:
    """Search documents, whose ``values`` have a row each and a column for each
    term. Returns how many scores were computed.

    Both hierarchies are walked down together. A pair of groups is left out if its
    bound is zero or below the weakest result of each of its queries; a bound
    that equals it stays, since a smaller id would win the tie."""
    strongest = np.argmax(values * weight, axis=1)
    order = np.argsort(strongest, kind="stable")  # documents that share their strongest term stand together
    levels = [values[order]]
    docs, scored = docs[order], 0
    while len(groups := levels[-1]) > 1:
        levels.append(np.maximum.reduceat(groups, np.arange(0, len(groups), FAN)))
    stack = [(len(tree.levels) - 1, 0, len(levels) - 1, np.zeros(1, np.int64))]
    while stack:
        high, group, level, among = stack.pop()
        first, end, own = tree.levels[high][group]
        if not len(own):
            continue
        bound = levels[level][among[:, None], own] @ weight[own]
        among = among[(bound > 0) & (bound >= best.score[first:end, -1].min())]
        if level == 0 and high == 0:
            bound = bound[(bound > 0) & (bound >= best.score[first, -1])]
            scored += len(bound)
            best.add(first, bound, docs[among])
        elif len(among):
            if level:
                among = ragged(among * FAN, np.minimum(FAN, len(levels[level - 1]) - among * FAN))
            below = range(group * FAN, min(len(tree.levels[high - 1]), group * FAN + FAN)) if high else (group,)
            stack += [(max(0, high - 1), g, max(0, level - 1), among) for g in reversed(below)]
    return scored


def _search_block(docs: DataFrame, queries: list[tuple[int, set[bytes]]], k: int) -> DataFrame:
    words = sorted(set().union(*[q for _, q in queries]))
    counts = stored(term_counts(docs, words), "term-counts")
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(words), np.int64)
    for row in counts.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # at most one row for each word
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    number = {w: i for i, w in enumerate(words)}
    # Queries that share their rarest term stand together.
    terms_of = [np.array(sorted(number[w] for w in q), np.int64) for _, q in queries]
    order = sorted(range(len(queries)), key=lambda i: int(terms_of[i][np.argmax(weight[terms_of[i]])]) if len(terms_of[i]) else -1)
    tree = QueryTree([terms_of[i] for i in order])
    most = max(FAN, BATCH_VALUES // max(1, len(words)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(order), k)
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                n, term, tf = part.column("n").to_numpy(), part.column("term"), part.column("tf").flatten().to_numpy()
                row = np.repeat(np.arange(len(n)), term.value_lengths().to_numpy())
                length = 10 + 90 * n * n_docs // n_terms
                values = np.zeros((len(n), len(words)), np.int64)
                values[row, term.flatten().to_numpy()] = 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 8 * length[row])
                search_batch(tree, weight, values, part.column("doc_id").to_numpy(), best)
        query, place = np.nonzero(best.score)
        if len(query):
            yield pa.RecordBatch.from_arrays([pa.array(np.array(order)[query]), pa.array(best.doc[query, place]), pa.array(best.score[query, place])], ["query", "doc_id", "score"])

    found = counts.mapInArrow(search, "query long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame([(i, q[0]) for i, q in enumerate(queries)], "query long, item_id long")
    ranked = rank_top(found, k, [F.desc("score"), "doc_id"], partition=["query"])
    return ranked.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, ties by
    doc_id: ``item_id, rank, doc_id, score``.

    Takes doc_id and text, and item_id and text; other columns are ignored,
    whatever their names. Null and empty texts have no terms: such items find
    nothing and such documents aren't found. Items that agree in id and text are
    one; those that share only the id are each ranked. Documents with one id
    are ranked as they are. Empty tables give an empty result.

    Every task searches its documents for all items of a block and hands on at
    most ``k`` of them for each. Blocks are cut by their distinct terms, which
    bounds what the driver and the tasks hold, however many items there are."""
    use_small_batches(docs.sparkSession)
    results, block, known = [docs.sparkSession.createDataFrame([], RESULT)], [], set()
    for row in items.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator():
        own = terms(row["text"])
        if block and len(known | own) > BLOCK_TERMS:
            results.append(_search_block(docs, block, k))
            block, known = [], set()
        if own:
            block.append((row["item_id"], own))
            known |= own
    if block:
        results.append(_search_block(docs, block, k))
    return reduce(DataFrame.unionAll, results)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are closest to each benchmark item?"""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
