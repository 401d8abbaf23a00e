"""From raw documents to packed training sequences.

Toxic documents go, one of each group of near copies stays, documents that hold
benchmark questions go, personal data is replaced, and what is left is packed.
Each stage works on all that the one before it kept, written as Parquet between
them. The stages take documents by doc_id; rows without one can't be judged and
end with the stage that finds near copies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.contamination import find_leaks
from copurchase.llm.near_copies import near_copies
from copurchase.llm.packing import pack
from copurchase.llm.surrogates import replace_personal_data, surrogate_key
from copurchase.llm.toxicity import score_toxicity, training_labels
from copurchase.sources.storage import new_folder
from copurchase.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon, learnt from the labels, doesn't find toxic."""
    scored = score_toxicity(docs, training_labels(table(spark, sf_dir, "labels")))
    return docs.join(scored.filter("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows that
    repeat an id with the same text are one; other texts under one id stay."""
    kept = near_copies(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def replace_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    replaced = replace_personal_data(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in the training sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("personal data", replace_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
