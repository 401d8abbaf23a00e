"""The language of web pages, from all that speaks for one.

A page's text, the language that its markup declares, its address's last label
and its host each say something, and any of them may be wrong. Bayes' rule adds
them up. The text's likelihood comes from three-byte sequences counted in texts
of known language. What a declaration or suffix is worth, and which languages a
host prefers, is counted over all pages; a host with few pages leans on its
parent domain, and that on the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.batches import text_bytes, text_parts, use_small_batches
from copurchase.llm.components import stored
from copurchase.llm.url_rules import host_and_path
from copurchase.sources.tables import table

#: Slots that three-byte sequences are hashed to.
SLOTS = 1 << 14

#: A text counts as this many independent sequences at most: neighbours depend on each other.
TEXT_WEIGHT = 50

#: Pages' worth of belief that a host or domain takes from the level above.
SMOOTHING = 5.0

_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) < 91), np.arange(256) + 32, np.arange(256)).astype(np.uint32)


def sequence_slots(text: np.ndarray) -> np.ndarray:
    b = _LOWER[text]
    return ((b[:-2] * np.uint32(961) + b[1:-1]) * np.uint32(961) + b[2:]) * np.uint32(2654435761) >> np.uint32(18)


def learn_sequences(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``texts`` (text, lang) and the log probability of every
    slot in each. All texts count; what reaches the driver has a fixed size for
    each language."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part, _ in text_parts(batches):
            text, at = text_bytes(part)
            for lang, a, b in zip(part.column("lang").to_pylist(), at[:-1], at[1:]):
                if b - a > 2:
                    own = total.setdefault(lang, np.zeros(SLOTS, np.int64))
                    own += np.bincount(sequence_slots(text[a:b]), minlength=SLOTS)
        for lang, own in total.items():
            slot = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot)), pa.array(slot.astype(np.int32)), pa.array(own[slot])], ["lang", "slot", "n"])

    rows = texts.filter("lang is not null").select("text", "lang").mapInArrow(counts, "lang string, slot int, n long").groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("slots"))
    found = {row.lang: row.slots for row in rows.collect()}
    languages = sorted(found)
    weights = np.full((len(languages), SLOTS), 0.5)
    for i, lang in enumerate(languages):
        for slot, n in found[lang]:
            weights[i, slot] += n
    return languages, np.log(weights / weights.sum(axis=1, keepdims=True))


#: What isn't text. Scripts and comments that nothing closes reach to the end, as in
#: browsers, and a tag ends before the next one: no part of a page is read many times.
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&\w+;"


def page_evidence(pages: DataFrame, logs: np.ndarray) -> DataFrame:
    """page_id, host, domain, suffix, declared and belief: the text's share of
    likelihood for each language."""
    html = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(html, MARKUP, " ")
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    host, _ = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), host.alias("host"), declared.alias("declared"), text.alias("text"))

    def beliefs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches):
            text, at = text_bytes(part)
            belief = []
            for a, b in zip(at[:-1], at[1:]):
                slots = sequence_slots(text[a:b]) if b - a > 2 else np.zeros(0, np.int64)
                log = logs[:, slots].sum(axis=1) * min(1.0, TEXT_WEIGHT / max(1, len(slots)))
                likely = np.exp(log - log.max())
                belief.append((likely / likely.sum()).tolist())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("page_id", "host", "declared")), pa.array(belief, pa.list_(pa.float64()))], ["page_id", "host", "declared", "belief"])

    found = rows.mapInArrow(beliefs, "page_id long, host string, declared string, belief array<double>")
    return found.withColumns({"domain": F.regexp_replace("host", r"^[^.]*\.(?=.*\.)", ""), "suffix": F.substring_index("host", ".", -1)})


def identify_languages(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """The likeliest language of every page among the languages of ``texts``.

    Takes page_id, url and html, and text and lang; other columns are ignored,
    whatever their names. Returns page_id, lang, probability, text_lang (by the
    text alone), declared and host. Null or empty html and urls add no evidence of
    their own; such pages follow the corpus. Repeated rows give a result each.
    Without texts of known language lang is null; without pages the result is
    empty."""
    use_small_batches(pages.sparkSession)
    languages, logs = learn_sequences(texts)
    if not languages:
        none = F.lit(None)
        return pages.select(F.col("page_id").cast("long"), none.cast("string").alias("lang"), none.cast("double").alias("probability"), none.cast("string").alias("text_lang"), none.cast("string").alias("declared"), host_and_path(F.col("url"))[0].alias("host"))
    rows = stored(page_evidence(pages, logs))
    n = len(languages)

    def total(name: str) -> Column:
        return F.array(*(F.sum(F.col("belief")[i]) for i in range(n))).alias(name)

    overall = rows.agg(total("all")).first()["all"]
    pages_n = sum(x or 0.0 for x in overall) or 1.0
    share = [max((x or 0.0) / pages_n, 1e-6) for x in overall]
    for key in ("declared", "suffix", "domain", "host"):
        rows = rows.join(rows.groupBy(key).agg(total(f"by_{key}")), key)

    def without(key: str, i: int) -> Column:
        """Pages of language i with the same key, this page left out."""
        return F.greatest(F.col(f"by_{key}")[i] - F.col("belief")[i], F.lit(0.0))

    def others(key: str) -> Column:
        return F.aggregate(f"by_{key}", F.lit(-1.0), lambda a, b: a + b)

    def weight(i: int) -> Column:
        domain = (without("domain", i) + SMOOTHING * share[i]) / (others("domain") + SMOOTHING)
        host = (without("host", i) + SMOOTHING * domain) / (others("host") + SMOOTHING)
        # How much likelier than overall this declaration and suffix are in language i.
        declared, suffix = (((without(k, i) + SMOOTHING * share[i]) / (others(k) + SMOOTHING)) / share[i] for k in ("declared", "suffix"))
        return F.greatest(F.col("belief")[i], F.lit(1e-30)) * host * declared * suffix

    names = F.array(*map(F.lit, languages))
    scored = rows.withColumn("weights", F.array(*(weight(i) for i in range(n))))
    best = F.array_max("weights")
    return scored.select(
        "page_id",
        names[F.array_position("weights", best) - 1].alias("lang"),
        (best / F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
        names[F.array_position("belief", F.array_max("belief")) - 1].alias("text_lang"),
        "declared",
        "host",
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language is each web page in?"""
    return identify_languages(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))
