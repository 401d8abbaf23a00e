"""Exporting the order-line table as order-log text and pair counts as the
text result format, and appending monthly batches to an order log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.functions.dates import utc_month
from copurchase.functions.lines import basket_id_of, items_of
from copurchase.functions.results import result_line
from copurchase.operators.cooccurrence import PAIRS, expand_pairs, pair_counts
from copurchase.sources import storage
from copurchase.sources.entries import bags_from_multiplicities, baskets_from_entries, delivered_entries, entry_bags, item_multiplicities
from copurchase.sources.log_sink import log_line, split_writable_baskets, write_log_lines
from copurchase.sources.result_files import split_writable, write_result_folder
from copurchase.sources.tables import table


def order_log_lines(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order-log lines ``order_id, value`` of writable baskets, and the
    baskets (``order_id, items``) that cannot be written."""
    good, bad = split_writable_baskets(baskets)
    return good.select("order_id", log_line(F.col("order_id"), F.col("items")).alias("value")), bad.select(
        "order_id", "items"
    )


def export_order_log_to(spark: SparkSession, entries: DataFrame, folder: str, rejected_folder: str) -> DataFrame:
    """Write the baskets of ``entries`` as an order-log folder, replacing
    it, and the unwritable baskets as Parquet to ``rejected_folder``.
    Returns the written lines, read back from the folder."""
    lines, bad = order_log_lines(baskets_from_entries(entries))
    write_log_lines(lines, folder, "overwrite")
    bad.write.mode("overwrite").parquet(rejected_folder)
    back = spark.read.option("lineSep", "\n").text(folder)
    return back.select(basket_id_of(F.col("value")).cast("bigint").alias("order_id"), "value")


def export_order_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the order-line table as order-log text into ``folder`` (a new
    folder under the shared folder when not given)."""
    folder = folder or storage.new_folder(spark, "exported-order-log")
    return export_order_log_to(spark, table(spark, tables_dir, "order_entries"), folder, folder + "-rejected")


def pair_count_lines(counts: DataFrame) -> DataFrame:
    """Text result lines of the writable pairs: ``value``."""
    good, _ = split_writable(counts)
    return good.select(result_line(F.col("item_a"), F.col("item_b"), F.col("cnt")).alias("value"))


def export_pair_counts_to(spark: SparkSession, entries: DataFrame, folder: str, rejected_folder: str) -> DataFrame:
    """Write the Pairs counts of ``entries`` as a text result folder (fails
    if it exists) and the unwritable pairs to ``rejected_folder``; returns
    the written lines read back."""
    counts = pair_counts(entry_bags(entries), (PAIRS,))
    if storage.exists(spark, folder):
        raise FileExistsError(f"target folder exists: {folder}")
    write_result_folder(counts, folder, rejected_folder)
    return spark.read.option("lineSep", "\n").text(folder).select("value")


def export_pair_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the order-line table's Pairs counts in the text result format."""
    folder = folder or storage.new_folder(spark, "exported-pair-counts")
    return export_pair_counts_to(spark, table(spark, tables_dir, "order_entries"), folder, folder + "-rejected")


def loaded_in(entries: DataFrame, month: date) -> DataFrame:
    """Order lines loaded in a UTC month: a range of ``loaded_at``, which the
    scan can filter by."""
    after = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    first, end = ((d - date(1970, 1, 1)).days * 86_400_000_000 for d in (month, after))
    return entries.where((F.col("loaded_at") >= F.timestamp_micros(F.lit(first))) & (F.col("loaded_at") < F.timestamp_micros(F.lit(end))))


def append_batch(spark: SparkSession, batch: DataFrame, folder: str, rejected_folder: str) -> None:
    """Append one batch of order lines (``order_id, item``) to an order-log
    folder as new part files: one line per order in the batch. Baskets that the
    format can't carry are appended as Parquet to ``rejected_folder``."""
    mult = batch.groupBy("order_id", "item").agg(F.count("*").cast("bigint").alias("m"))
    bags = mult.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("item", "m"))).alias("bag"))
    baskets = bags.select(
        "order_id", F.flatten(F.transform("bag", lambda s: F.array_repeat(s["item"], s["m"].cast("int")))).alias("items")
    )
    lines, bad = order_log_lines(baskets)
    write_log_lines(lines, folder, "append")
    bad.write.mode("append").parquet(rejected_folder)


def read_order_log_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """An order-log folder read back: ``basket_id, items`` per line."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(basket_id_of(F.col("value")).alias("basket_id"), items_of(F.col("value")).alias("items"))


def append_order_log_to(spark: SparkSession, entries: DataFrame, folder: str) -> DataFrame:
    """Append each load month of ``entries`` to ``folder``, in month order,
    and return the folder read back. Each batch is one append job over its
    month's rows; earlier part files are never rewritten. Baskets that can't be
    written go to ``<folder>-rejected``. The month list is the only thing
    collected to the driver (one row per month)."""
    months = entries.select(utc_month(F.col("loaded_at")).alias("month")).distinct().orderBy("month").collect()
    for row in months:
        append_batch(spark, delivered_entries(loaded_in(entries, row["month"])), folder, folder + "-rejected")
    return read_order_log_baskets(spark, folder)


def append_order_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Append the order-line table month by month to an order-log folder."""
    folder = folder or storage.new_folder(spark, "appended-order-log")
    return append_order_log_to(spark, table(spark, tables_dir, "order_entries"), folder)


def pair_counts_by_load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs counts of each UTC month in which order lines were loaded: ``month,
    item_a, item_b, cnt``. The lines of an order loaded in one month are a basket."""
    entries = table(spark, tables_dir, "order_entries")
    usable = entries.where(F.col("order_id").isNotNull() & F.col("item").isNotNull())
    lines = usable.select("entry_id", utc_month(F.col("loaded_at")).alias("month"), "order_id", "item").distinct()
    lines = lines.select(F.struct("month", "order_id").alias("basket"), "item")
    bags = bags_from_multiplicities(item_multiplicities(lines, "basket"), "basket").select("basket.month", "bag")
    pairs = expand_pairs(bags, ("month",), (PAIRS,))
    return pairs.groupBy("month", "item_a", "item_b").agg(F.sum("cnt").cast("bigint").alias("cnt"))


PAIR_COUNTS_BY_LOAD_MONTH_SQL = """
WITH line AS (
  SELECT DISTINCT entry_id, order_id, item, CAST(date_trunc('month', loaded_at) AS DATE) AS month
  FROM order_entries WHERE order_id IS NOT NULL AND item IS NOT NULL
), m AS (SELECT month, order_id, item, count(*) AS m FROM line GROUP BY ALL)
SELECT a.month, a.item AS item_a, b.item AS item_b, CAST(sum(2 * a.m * b.m) AS BIGINT) AS cnt
FROM m a JOIN m b ON a.month = b.month AND a.order_id = b.order_id AND a.item < b.item GROUP BY ALL
"""
