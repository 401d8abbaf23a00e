"""Token counts of whole texts.

Texts are encoded in Arrow functions that return lengths only. Each function
takes its batch in parts of equal bytes, and cuts long texts where the
tokenizer's result cannot change, so memory follows neither the number nor the
length of the texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.batches import text_parts, use_small_batches
from copurchase.llm.encoders import count, encoder, read_tokenizer
from copurchase.sources.tables import table


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it has over ``limit`` tokens.

    Takes doc_id and text; other columns are ignored, whatever their names.
    Returns doc_id, n_bytes, n_tokens, over_limit, one row for each input row,
    repeated ids included. Null and empty texts have 0 bytes and tokens. Special
    strings inside a text count as the tokenizer's library reads them; no begin
    or end tokens are added. An empty table gives an empty result."""
    use_small_batches(docs.sparkSession)
    content = read_tokenizer(tokenizer)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content, count)
        for part, size in text_parts(batches):
            tokens = [encode(text) if text else 0 for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sizes = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")
    return sizes.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many byte-level tokens does each document have, and which exceed a 512-token context?"""
    return count_tokens(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
