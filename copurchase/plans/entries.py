"""Jobs over the shop's order-line table ``order_entries``.

Baskets are assembled per order after removing redelivered copies and rows
without an order or item (see :mod:`copurchase.sources.entries`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.operators.cooccurrence import (
    PAIRS,
    STRIPES,
    basket_stripes,
    expand_pairs,
    flatten_stripes,
    multi_item,
    neighbour_maps,
    pair_counts,
    pairs_holding,
)
from copurchase.operators.recommend import related_report as _related_report
from copurchase.operators.recommend import top_related as _top_related
from copurchase.operators.recommend import top_related_batch as _top_related_batch
from copurchase.sources.entries import (
    baskets_from_entries as _baskets_from_entries,
    delivered_entries,
    entry_bags,
    item_multiplicities,
    lines_of_baskets_holding,
    repeated_item_baskets,
)
from copurchase.sources.storage import shared_folder
from copurchase.sources.tables import table

DEFAULT_ITEM = "item42"
TOP_K = 10


def _bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entry_bags(table(spark, tables_dir, "order_entries"))


def _bags_holding(spark: SparkSession, tables_dir: str, item: str) -> DataFrame:
    """Bags of only the orders holding ``item``; the restriction runs on raw
    rows before the dedupe, which is safe because copies share their order."""
    shared_folder(spark)
    raw = lines_of_baskets_holding(table(spark, tables_dir, "order_entries"), "order_id", item)
    return entry_bags(raw)


def baskets_from_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per order: ``order_id, items, n_items``."""
    return _baskets_from_entries(table(spark, tables_dir, "order_entries"))


def entry_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs-rule counts: ``item_a, item_b, cnt``."""
    return pair_counts(_bags(spark, tables_dir), (PAIRS,))


def entry_stripe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripes-rule counts: ``item_a, item_b, cnt``."""
    return pair_counts(_bags(spark, tables_dir), (STRIPES,))


def expand_entry_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, every pair it contributes with its Pairs weight."""
    bags = _bags(spark, tables_dir)
    return expand_pairs(bags, ("order_id",), (PAIRS,))


def entry_basket_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order and distinct item, the stripe of greater items' counts."""
    return basket_stripes(multi_item(_bags(spark, tables_dir)), ("order_id",))


def item_neighbour_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged neighbour map per item: ``item, stripe, n_neighbours, total``."""
    return neighbour_maps(_bags(spark, tables_dir))


def flatten_neighbour_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbour maps turned back into pair-count rows."""
    return flatten_stripes(neighbour_maps(_bags(spark, tables_dir)))


def entry_duplicate_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders holding an item on more than one distinct entry."""
    mult = item_multiplicities(delivered_entries(table(spark, tables_dir, "order_entries")), "order_id")
    return repeated_item_baskets(mult, "order_id")


def pair_stripe_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose Pairs count is not twice their Stripes count."""
    both = pair_counts(_bags(spark, tables_dir), (PAIRS, STRIPES))
    return both.where(F.col("pairs_cnt") != 2 * F.col("stripes_cnt"))


def distinct_basket_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders holding both items of each pair."""
    counts = pair_counts(_bags(spark, tables_dir), ("baskets",))
    return counts.select("item_a", "item_b", F.col("cnt").alias("n_orders"))


def top_related(spark: SparkSession, tables_dir: str, item: str = DEFAULT_ITEM, k: int = TOP_K) -> DataFrame:
    """The ``k`` pairs holding ``item`` with the highest Pairs count."""
    return _top_related(pairs_holding(_bags_holding(spark, tables_dir, item), item, (PAIRS,)), item, k)


def top_related_batch(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Each item's ``k`` most frequent partners by Pairs count."""
    return _top_related_batch(pair_counts(_bags(spark, tables_dir), (PAIRS,)), k)


def related_report(spark: SparkSession, tables_dir: str, item: str = DEFAULT_ITEM, k: int = TOP_K) -> DataFrame:
    """One item's top ``k`` under both counting rules."""
    both = pairs_holding(_bags_holding(spark, tables_dir, item), item, (PAIRS, STRIPES))
    return _related_report(
        {
            "pairs": both.select("item_a", "item_b", F.col("pairs_cnt").alias("cnt")),
            "stripes": both.select("item_a", "item_b", F.col("stripes_cnt").alias("cnt")),
        },
        item,
        k,
    )


# Largest answer table broadcast to the request log; beyond it the answers
# are joined with a shuffle.
MAX_BROADCAST_ANSWERS = 2_000_000


def request_recommendations(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The top ``k`` pairs for the item each valid advisor prompt names:
    ``request_id, rank, item_a, item_b, cnt``.

    Prompts are reduced to distinct valid texts, each text is answered once
    from the Pairs counts (ranked before they meet the texts, so that each task
    hands on ``k`` rows of an item at most), and the answers are joined back to the prompts. The answer table
    holds at most ``k`` rows per distinct text; it is broadcast to the prompt
    log when its size allows, so the most requested item does not gather its
    prompts in one task."""
    from copurchase.operators.recommend import rank_top
    from copurchase.plans.result_files import validate_request_rows

    shared_folder(spark)
    requests = validate_request_rows(table(spark, tables_dir, "item_requests")).where("is_valid")
    texts = requests.select("item").distinct()
    counts = pair_counts(_bags(spark, tables_dir), (PAIRS,))
    sides = counts.select(
        "item_a", "item_b", "cnt", F.explode(F.array_distinct(F.array("item_a", "item_b"))).alias("item")
    )
    answers = rank_top(sides, k, [F.desc("cnt"), "item_a", "item_b"], partition=["item"]).join(texts, "item", "left_semi").checkpoint()
    if answers.count() <= MAX_BROADCAST_ANSWERS:
        answers = F.broadcast(answers)
    return requests.select("request_id", "item").join(answers, "item").select("request_id", "rank", "item_a", "item_b", "cnt")


# Check SQL (DuckDB) over the same tables, written as a relational
# self-join on the order so that it shares no logic with the array expansion.
ENTRY_MULTIPLICITIES_SQL = """
WITH e AS (
  SELECT entry_id, any_value(order_id) AS order_id, any_value(item) AS item
  FROM order_entries WHERE order_id IS NOT NULL AND item IS NOT NULL GROUP BY entry_id
)
SELECT order_id, item, count(*) AS m FROM e GROUP BY order_id, item
"""

ENTRY_BOTH_COUNTS_SQL = f"""
WITH m AS ({ENTRY_MULTIPLICITIES_SQL})
SELECT a.item AS item_a, b.item AS item_b,
       CAST(sum(2 * a.m * b.m) AS BIGINT) AS pairs_cnt, CAST(sum(b.m) AS BIGINT) AS stripes_cnt,
       CAST(count(*) AS BIGINT) AS n_orders
FROM m a JOIN m b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY 1, 2
"""

ENTRY_PAIR_COUNTS_SQL = f"SELECT item_a, item_b, pairs_cnt AS cnt FROM ({ENTRY_BOTH_COUNTS_SQL})"
ENTRY_STRIPE_COUNTS_SQL = f"SELECT item_a, item_b, stripes_cnt AS cnt FROM ({ENTRY_BOTH_COUNTS_SQL})"
DISTINCT_BASKET_PAIR_COUNTS_SQL = f"SELECT item_a, item_b, n_orders FROM ({ENTRY_BOTH_COUNTS_SQL})"
PAIR_STRIPE_DIVERGENCE_SQL = f"""
SELECT item_a, item_b, pairs_cnt, stripes_cnt FROM ({ENTRY_BOTH_COUNTS_SQL}) WHERE pairs_cnt <> 2 * stripes_cnt
"""
EXPAND_ENTRY_PAIRS_SQL = f"""
WITH m AS ({ENTRY_MULTIPLICITIES_SQL})
SELECT a.order_id, a.item AS item_a, b.item AS item_b, CAST(2 * a.m * b.m AS BIGINT) AS cnt
FROM m a JOIN m b ON a.order_id = b.order_id AND a.item < b.item
"""
ENTRY_DUPLICATE_BASKETS_SQL = f"""
WITH m AS ({ENTRY_MULTIPLICITIES_SQL})
SELECT order_id, CAST(sum(m) AS BIGINT) AS n_items, CAST(count(*) AS BIGINT) AS n_distinct
FROM m GROUP BY order_id HAVING sum(m) > count(*)
"""
FLATTEN_NEIGHBOUR_MAPS_SQL = ENTRY_STRIPE_COUNTS_SQL
TOP_RELATED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, item_a, item_b) AS BIGINT) AS rank, item_a, item_b, cnt
FROM ({ENTRY_PAIR_COUNTS_SQL}) WHERE item_a = 'item42' OR item_b = 'item42'
ORDER BY cnt DESC, item_a, item_b LIMIT 10
"""
RELATED_REPORT_SQL = f"""
SELECT * FROM (
  SELECT method, CAST(row_number() OVER (PARTITION BY method ORDER BY cnt DESC, item_a, item_b) AS BIGINT) AS rank,
         item_a, item_b, cnt
  FROM (SELECT 'pairs' AS method, item_a, item_b, pairs_cnt AS cnt FROM ({ENTRY_BOTH_COUNTS_SQL})
        UNION ALL SELECT 'stripes', item_a, item_b, stripes_cnt FROM ({ENTRY_BOTH_COUNTS_SQL}))
  WHERE item_a = 'item42' OR item_b = 'item42'
) WHERE rank <= 10
"""
TOP_RELATED_BATCH_SQL = f"""
SELECT item, other, cnt, rank FROM (
  SELECT item, other, cnt, CAST(row_number() OVER (PARTITION BY item ORDER BY cnt DESC, other) AS BIGINT) AS rank
  FROM (SELECT item_a AS item, item_b AS other, cnt FROM ({ENTRY_PAIR_COUNTS_SQL})
        UNION ALL SELECT item_b, item_a, cnt FROM ({ENTRY_PAIR_COUNTS_SQL}))
) WHERE rank <= 10
"""
BASKETS_FROM_ENTRIES_SQL = r"""
WITH e AS (
  SELECT entry_id, any_value(order_id) AS order_id, any_value(item) AS item
  FROM order_entries WHERE order_id IS NOT NULL AND item IS NOT NULL GROUP BY entry_id
)
SELECT order_id, list(item ORDER BY item) AS items, CAST(count(*) AS BIGINT) AS n_items FROM e GROUP BY order_id
"""
EXPORT_ORDER_LOG_SQL = f"""
SELECT order_id, CAST(order_id AS VARCHAR) || CASE WHEN n_items > 0 THEN '|' || array_to_string(items, '|') ELSE '' END AS value
FROM ({BASKETS_FROM_ENTRIES_SQL}) WHERE NOT list_bool_or([regexp_matches(x, '[|\\n\\r]') FOR x IN items])
"""
EXPORT_PAIR_COUNTS_SQL = f"""
SELECT item_a || ' ' || item_b || chr(9) || CAST(cnt AS VARCHAR) AS value FROM ({ENTRY_PAIR_COUNTS_SQL})
WHERE item_a <> '' AND item_b <> '' AND NOT regexp_matches(item_a || item_b, '[ \\t\\r\\n\\f\\v]')
"""
APPEND_ORDER_LOG_SQL = r"""
WITH e AS (
  SELECT entry_id, any_value(order_id) AS order_id, any_value(item) AS item, any_value(strftime(loaded_at, '%Y-%m')) AS month
  FROM order_entries WHERE order_id IS NOT NULL AND item IS NOT NULL GROUP BY entry_id
), b AS (
  SELECT month, order_id, list(item ORDER BY item) AS items FROM e GROUP BY month, order_id
), w AS (
  SELECT CAST(order_id AS VARCHAR) AS basket_id, items FROM b
  WHERE NOT list_bool_or([regexp_matches(x, '[|\n\r]') FOR x IN items])
)
SELECT basket_id,
       CASE WHEN list_bool_and([x = '' FOR x IN items]) THEN []::VARCHAR[] ELSE items END AS items
FROM w
"""
REQUEST_RECOMMENDATIONS_SQL = f"""
WITH req AS (
  SELECT request_id, item FROM item_requests
  WHERE coalesce(regexp_full_match(item, 'item[0-9]+') AND length(ltrim(substr(item, 5), '0')) <= 3, false)
), c AS ({ENTRY_PAIR_COUNTS_SQL}),
hits AS (SELECT q.item, c.item_a, c.item_b, c.cnt FROM (SELECT DISTINCT item FROM req) q JOIN c ON q.item = c.item_a OR q.item = c.item_b),
top AS (
  SELECT * FROM (
    SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY cnt DESC, item_a, item_b) AS BIGINT) AS rank,
           item_a, item_b, cnt FROM hits
  ) WHERE rank <= 10
)
SELECT r.request_id, t.rank, t.item_a, t.item_b, t.cnt FROM req r JOIN top t ON r.item = t.item
"""
