"""Jobs that judge how items go together and advise on whole orders, over the
shop's order-line table ``order_entries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.functions.dates import utc_month
from copurchase.operators import advice, associations
from copurchase.operators.cooccurrence import PAIRS, pair_counts
from copurchase.operators.recommend import top_related_batch
from copurchase.operators.trees import strongest_tree
from copurchase.plans.entries import ENTRY_BOTH_COUNTS_SQL, ENTRY_MULTIPLICITIES_SQL, TOP_K, TOP_RELATED_BATCH_SQL
from copurchase.sources.entries import entry_bags
from copurchase.sources.storage import stored
from copurchase.sources.tables import table


def _bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(entry_bags(table(spark, tables_dir, "order_entries")), "bags")


def lift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of items, those first that share orders far more often than
    chance would have it."""
    bags = _bags(spark, tables_dir)
    pairs = pair_counts(bags, ("baskets",)).withColumnRenamed("cnt", "n_orders")
    return associations.lift(pairs, bags.select(F.col("bag.item").alias("items")))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items predict which others, from all item sets that 20 orders and
    one order in 200 hold."""
    return associations.association_rules(_bags(spark, tables_dir).select(F.col("bag.item").alias("items")))


def advise_orders(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Up to ``k`` further items for every order, by the votes of its items."""
    bags = _bags(spark, tables_dir)
    partners = stored(top_related_batch(pair_counts(bags, (PAIRS,)), TOP_K), "partners")
    return advice.advise_orders(bags.select("order_id", F.explode("bag.item").alias("item")), partners, k)


def monthly_advice_backtest(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """How often would advice from earlier months have named what customers of
    a month then bought together?"""
    lines = table(spark, tables_dir, "order_entries").where("order_id IS NOT NULL AND item IS NOT NULL")
    lines = lines.select("entry_id", "order_id", "item", "ordered_at").distinct()
    items = lines.groupBy("order_id", "item").agg(F.count("*").alias("m"), F.min("ordered_at").alias("at"))
    bags = items.groupBy("order_id").agg(utc_month(F.min("at")).alias("month"), F.array_sort(F.collect_list(F.struct("item", "m"))).alias("bag"))
    return advice.monthly_backtest(stored(bags.drop("order_id"), "bags"), k)


def catalogue_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue as a tree of its strongest associations: cut it at any
    strength to get groups of items for shelves and category pages. A pair's
    strength is the share of the orders with either item that hold both."""
    bags = _bags(spark, tables_dir)
    one = stored(associations.item_orders(bags.select(F.col("bag.item").alias("items"))), "item-orders")
    pairs = pair_counts(bags, ("baskets",)).withColumnRenamed("cnt", "n_orders")
    for side in "ab":
        pairs = pairs.join(one.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    return strongest_tree(pairs.withColumn("strength", F.col("n_orders") / (F.col("n_a") + F.col("n_b") - F.col("n_orders"))))


# Check SQL (DuckDB) over the same tables.
LIFT_REPORT_SQL = f"""
WITH m AS ({ENTRY_MULTIPLICITIES_SQL}), one AS (SELECT item, count(*) AS n FROM m GROUP BY item),
     total AS (SELECT count(DISTINCT order_id) AS n FROM m)
SELECT item_a, item_b, n_orders, a.n * b.n / total.n AS expected, n_orders / (a.n * b.n / total.n) AS lift
FROM ({ENTRY_BOTH_COUNTS_SQL}) JOIN one a ON a.item = item_a JOIN one b ON b.item = item_b, total
"""
ADVISE_ORDERS_SQL = f"""
WITH m AS ({ENTRY_MULTIPLICITIES_SQL}), top AS ({TOP_RELATED_BATCH_SQL}),
votes AS (
  SELECT order_id, other AS item, count(*) AS n_votes, CAST(sum(cnt) AS BIGINT) AS cnt
  FROM m JOIN top USING (item) GROUP BY ALL
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY n_votes DESC, cnt DESC, item) AS rank, item, n_votes, cnt
FROM votes ANTI JOIN m USING (order_id, item) QUALIFY rank <= 10
"""
# Counts the pairs of all earlier months again for each month.
MONTHLY_ADVICE_BACKTEST_SQL = """
WITH line AS (
  SELECT DISTINCT entry_id, order_id, item, ordered_at FROM order_entries WHERE order_id IS NOT NULL AND item IS NOT NULL
), placed AS (SELECT order_id, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS month FROM line GROUP BY 1),
m AS (SELECT month, order_id, item, count(*) AS m FROM line JOIN placed USING (order_id) GROUP BY ALL),
pair AS (SELECT a.month, a.order_id, a.item, b.item AS other, 2 * a.m * b.m AS w FROM m a JOIN m b ON a.order_id = b.order_id AND a.item <> b.item),
advice AS (
  SELECT month, item, other, row_number() OVER (PARTITION BY month, item ORDER BY w DESC, other) AS rank
  FROM (SELECT t.month, item, other, sum(w) AS w FROM (SELECT DISTINCT month FROM placed) t JOIN pair p ON p.month < t.month GROUP BY ALL)
  QUALIFY rank <= 10
), prompt AS (SELECT DISTINCT month, order_id, item FROM pair)
SELECT month, rank, count(*) AS n_prompts, count(pair.order_id) AS n_hits, count(pair.order_id) / count(*) AS hit_rate
FROM prompt JOIN advice USING (month, item) LEFT JOIN pair USING (month, order_id, item, other) GROUP BY ALL
"""
