"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from copurchase.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute(docs, items, k=10):
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, length, df = len(held), sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(TERM.findall((text or "").translate(LOWER))) if t in c), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


def test_results_equal_scoring_everything(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "abcdefgé" for b in "xyz012"] + ["Long" * 40]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, some(rng.randrange(1, 30))) for i in range(300)] + [(400, None), (401, ""), (402, "?! -"), (403, some(5000))]
    docs += [(500 + i, docs[7][1]) for i in range(30)] + [(7, docs[7][1].upper())]  # copies tie, one id stands twice
    items = [(i, some(rng.randrange(1, 12))) for i in range(40)] + [(50, None), (51, "nowhere"), (52, "LONG" * 40), (53, docs[7][1]), (53, docs[7][1]), (53, "ax")]
    tables = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(4), spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, list(dict.fromkeys(items)))
    assert sorted(tuple(r) for r in search.search(*tables).collect()) == want
    monkeypatch.setattr(search, "BLOCK_TERMS", 12)
    few = tables[1].where("item_id BETWEEN 5 AND 9")
    assert sorted(tuple(r) for r in search.search(tables[0], few).collect()) == [r for r in want if 5 <= r[0] <= 9]
    assert search.search(tables[0].limit(0), tables[1]).count() == 0 and search.search(tables[0], tables[1].limit(0)).count() == 0


def test_bounds_leave_out_most_documents():
    rng = np.random.default_rng(3)
    groups, size, n = 40, 10, 2000
    home = rng.integers(groups, size=n)  # each document draws its terms from one of 40 subjects
    values = np.zeros((n, groups * size), np.int64)
    values[np.repeat(np.arange(n), 5), np.repeat(home, 5) * size + rng.integers(size, size=5 * n)] = rng.integers(1, 1000, 5 * n)
    queries = [np.arange(g * size, g * size + size) for g in range(groups)]
    best = search.Best(groups, 10)
    scored = search.search_batch(search.QueryTree(queries), np.ones(groups * size, np.int64), values, np.arange(n), best)
    full = np.stack([values[:, q].sum(axis=1) for q in queries])
    assert np.array_equal(best.score, -np.sort(-full, axis=1)[:, :10]) and scored < 0.1 * full.size
