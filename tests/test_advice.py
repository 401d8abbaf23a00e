"""Associations and advice on orders against recounts, and the helpers that keep
frequent keys apart."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from copurchase.operators import advice, associations
from copurchase.operators.numbering import numbered
from copurchase.plans import advice as plans
from copurchase.plans import entries
from tests.compare import duck_rows


@pytest.fixture(scope="module")
def baskets() -> list[tuple[str, ...]]:
    """Made-up baskets: one item in most, sets of five bought together, single and odd items."""
    rng = random.Random(4)
    sets = [["a", "b", "c", "d", "e"], ["", "é", "item10", "item2", "x y"]]
    out = []
    for _ in range(400):
        items = {"hot"} if rng.random() < 0.7 else set()
        items |= set(rng.choice(sets)[: rng.randrange(1, 6)]) if rng.random() < 0.6 else set()
        items |= {f"i{rng.randrange(60)}" for _ in range(rng.randrange(4))}
        out.append(tuple(sorted(items or {"one"})))
    return out


def brute_sets(baskets, least):
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(b, k))
    return {s: n for s, n in counts.items() if n >= least}


def test_rules_of_all_sizes_equal_a_recount(spark, baskets):
    df = spark.createDataFrame([(list(b),) for b in baskets], "items array<string>").repartition(3)
    found = {tuple(r["items"]): r["n"] for r in associations.frequent_sets(df, 12, len(baskets), chunk=90, block=40).collect()}
    sets = brute_sets(baskets, 12)
    assert found == sets and max(map(len, sets)) == 6
    want = {}
    for s, n in sets.items():
        for c in s if len(s) > 1 else ():
            rest = tuple(x for x in s if x != c)
            want[rest, c] = (n, pytest.approx(n / sets[rest]), pytest.approx(n / sets[rest] * len(baskets) / sets[(c,)]))
    rows = associations.association_rules(df, min_orders=12, min_share=0.005).collect()
    assert {(tuple(r.antecedent), r.consequent): (r.n_orders, r.confidence, r.lift) for r in rows} == want and len(rows) == len(want)


def test_no_rules_without_frequent_sets(spark):
    assert associations.association_rules(spark.createDataFrame([], "items array<string>")).count() == 0
    assert associations.association_rules(spark.createDataFrame([(["a", "b"],)], "items array<string>")).count() == 0


def test_lift_ranks_every_pair_once(spark, odd):
    rows = plans.lift_report(spark, odd).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.lift >= b.lift * (1 - 1e-9) for a, b in zip(rows, rows[1:]))
    want = {(a, b): (n, pytest.approx(e), pytest.approx(x)) for a, b, n, e, x in duck_rows(plans.LIFT_REPORT_SQL, odd)}
    assert {(r.item_a, r.item_b): (r.n_orders, r.expected, r.lift) for r in rows} == want


def test_numbers_run_on_over_slices_and_null_groups(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), i) for i in range(3000)]
    got = numbered(spark.createDataFrame(rows, "g string, v long").repartition(7), ["v"], within=["g"]).collect()
    for group in ("a", "b", None):
        assert [r["v"] for r in sorted((r for r in got if r["g"] == group), key=lambda r: r["rank"])] == [v for g, v in rows if g == group]
        assert sorted(r["rank"] for r in got if r["g"] == group) == list(range(1, sum(g == group for g, _ in rows) + 1))


def test_orders_get_the_same_advice_when_partners_are_too_many_to_send(spark, baskets):
    held = spark.createDataFrame([(i, x) for i, b in enumerate(baskets) for x in b], "order_id long, item string")
    pairs = Counter((x, y) for b in baskets for x in b for y in b if x != y)
    partners = spark.createDataFrame([(x, y, n) for (x, y), n in pairs.items() if n > 5], "item string, other string, cnt long")
    want = set()
    for i, b in enumerate(baskets):
        votes = Counter(y for x in b for y in {y for (z, y), n in pairs.items() if z == x and n > 5} if y not in b)
        score = {y: (-v, -sum(pairs[x, y] for x in b if pairs[x, y] > 5), y) for y, v in votes.items()}
        want |= {(i, k, y, -score[y][0], -score[y][1]) for k, y in enumerate(sorted(score, key=score.get)[:10], 1)}
    for limit in (10**6, 0):
        assert {tuple(r) for r in advice.advise_orders(held, partners, limit=limit).collect()} == want


def test_a_month_is_judged_by_earlier_months_only(spark):
    bag = lambda *items: [(i, 1) for i in items]
    months = ["2026-01-01", "2026-02-01", "2026-04-01"]
    rows = [(months[0], bag("a", "b")), (months[1], bag("a", "c")), (months[1], bag("a", "c")), (months[1], bag("b")), (months[2], bag("a", "c"))]
    bags = spark.createDataFrame(rows, "month string, bag array<struct<item:string,m:long>>").withColumn("month", F.to_date("month"))
    got = {(str(r["month"]), r["rank"]): (r.n_prompts, r.n_hits) for r in advice.monthly_backtest(bags).collect()}
    # February knows a-b only: its orders ask about a twice, c has no partner yet.
    assert got == {(months[1], 1): (2, 0), (months[2], 1): (2, 2), (months[2], 2): (1, 0)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_catalogue_tree_takes_pairs_by_strength(spark, data_root, which):
    tables = f"{data_root}/{which}"
    baskets = [set(r["items"]) for r in entries.baskets_from_entries(spark, tables).collect()]
    one = Counter(i for b in baskets for i in b)
    both = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    pairs = sorted((-Fraction(n, one[a] + one[b] - n), a, b, n) for (a, b), n in both.items())
    group = {i: i for i in one}

    def top(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    want = set()
    for s, a, b, n in pairs:
        if top(a) != top(b):
            group[top(a)] = top(b)
            want.add((a, b, n, float(-s)))
    assert {tuple(r) for r in plans.catalogue_tree(spark, tables).collect()} == want
