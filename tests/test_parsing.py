"""Line tokenising, item-name validation and result-line parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from copurchase.functions.items import bag_of, valid_item_name

LINES = [
    ("", "", []),
    ("5", "5", []),
    ("6|a|", "6", ["a"]),
    ("7|a|b||", "7", ["a", "b"]),
    ("8|a||b", "8", ["a", "", "b"]),
    ("|a|b", "", ["a", "b"]),
    ("x|a|b", "x", ["a", "b"]),
    ("9|a |b", "9", ["a ", "b"]),
    ("|||", "", []),
    ("10|a|a ", "10", ["a", "a "]),
    ("11|a|b\r", "11", ["a", "b"]),
    ("12|a|b\r\r", "12", ["a", "b\r"]),
    ("13|A|a|\u00e4|a\u0308", "13", ["A", "a", "\u00e4", "a\u0308"]),
    ("14|a\tb|c", "14", ["a\tb", "c"]),
]


@pytest.mark.parametrize(
    "text,ok",
    [
        ("item0", True), ("item999", True), ("item007", True), ("item0999", True), ("item0000", True),
        ("item1000", False), ("item", False), ("Item1", False), ("item-1", False), ("item1x", False),
        ("", False), (None, False), (" item1", False), ("item1\n", False), ("item\u0663", False), ("item42 ", False),
    ],
)
def test_item_names(spark, text, ok):
    df = spark.createDataFrame([(text,)], "item string")
    assert df.select(valid_item_name(F.col("item"))).first()[0] is ok


def test_bag_of_counts_repeats(spark):
    df = spark.createDataFrame([(["b", "a", "b", "item10", "item2"],)], "items array<string>")
    bag = df.select(bag_of(F.col("items")).alias("bag")).first()["bag"]
    assert [(s["item"], s["m"]) for s in bag] == [("a", 1), ("b", 2), ("item10", 1), ("item2", 1)]
