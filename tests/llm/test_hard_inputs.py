"""Inputs made up to defeat hashes and patterns."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from copurchase.llm import near_vectors as near_vectors_module
from copurchase.llm.languages import MARKUP
from copurchase.llm.near_copies import near_copies
from copurchase.llm.near_vectors import near_vectors


def test_unlike_long_words_are_no_copies(spark):
    bits = [bin(i).count("1") % 2 for i in range(2048)]  # sums modulo 2 ** 64 agree for this word and its mirror image
    words = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    docs = spark.createDataFrame([(i, f"one two {w} three four") for i, w in enumerate(words)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_copies(docs).collect()} == {(0, 0), (1, 1)}


def test_open_markup_takes_one_pass(spark):
    page = F.repeat(F.lit("<!--"), F.lit(250_000))
    texts = {"<p>a<!-- b --> c</p>": " a  c ", "a<script>x</SCRIPT>b": "a b", "1 < 2 <b>c": "1 < 2  c", "a<style>b": "a "}
    rows = spark.createDataFrame(list(texts.items()), "html string, want string")
    assert rows.where(F.regexp_replace("html", MARKUP, " ") != F.col("want")).isEmpty()
    spark.range(1).select(F.length(F.regexp_replace(page, MARKUP, " "))).collect()
    start = time.monotonic()
    assert spark.range(1).select(F.length(F.regexp_replace(F.concat(page, F.col("id").cast("string")), MARKUP, " "))).first()[0] == 1
    assert time.monotonic() - start < 5


def test_a_pair_at_the_edge_of_a_block_counts_once(spark):
    for shift in range(-3, 4):
        # Two vectors whose cosine is the limit, give or take a last digit.
        x = 0.95 + shift * 1e-16
        rows = [(1, [1.0, 0.0]), (2, [x, (1 - x * x) ** 0.5])]
        got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
        assert {r.n_links for r in got} in ({0}, {1})


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    vectors = [[1.0, 0.0, 0.0], [0.99, 0.01, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    rows = [(i, vectors[i % 2 if i < 3000 else 2 + i % 2]) for i in range(4000)]
    stored_rows, stored = [], near_vectors_module.stored

    def count(df):
        out = stored(df)
        if "vectors" in df.columns:
            stored_rows.append(out.select(F.sum(F.octet_length("ids") / 8)).first()[0])
        return out

    monkeypatch.setattr(near_vectors_module, "stored", count)
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).groupBy("component_id", "n_links").count().collect()
    assert stored_rows == [4]
    assert {tuple(r) for r in got} == {(0, 2999, 3000), (3000, 499, 500), (3001, 499, 500)}
