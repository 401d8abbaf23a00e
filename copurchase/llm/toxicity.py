"""Toxicity scores from a weighted lexicon.

Letters that look alike and digits used as letters are folded first. Labelled
documents then show which word beginnings stand out in toxic texts, and which
longer forms of them are harmless. An Aho-Corasick automaton finds all entries
in one pass over a text; their weights, set against the text's length, give the
score, calibrated by logistic regression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.batches import text_parts, use_small_batches
from copurchase.sources.tables import table

#: Characters written in place of Latin letters: digits and signs, then Cyrillic
#: and Greek letters of the same look.
LOOKALIKES = "013457@$" + "аеіјорсухѕԁһ" + "αεικορυχ"
LETTERS = "oieastas" + "aeijopcyxsdh" + "aeikopux"

#: Labelled documents that the lexicon and the calibration are learnt from, at most.
TRAINING_ROWS = 20_000

#: Entries of the lexicon and of its exceptions, at most; the strongest stay.
LEXICON_SIZE = 5_000

#: Natural logarithm of how much likelier, at least, an entry is in toxic texts.
LEAST_WEIGHT = 1.5

Lexicon = list[tuple[str, float]]


def folded(text: Column) -> Column:
    """Lower case, with look-alikes replaced by the Latin letters they stand for."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), LOOKALIKES, LETTERS)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Word beginnings of 3 to 12 letters with their weights, from folded text and toxic.

    The weight is the log of the ratio between an entry's share of toxic and of
    clean words, less two standard errors. An entry that adds nothing to a
    shorter one is left out. Longer forms that clean texts prefer are kept with
    weight 0, as exceptions. Copies of a text count once."""
    once = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    words = once.select("toxic", F.explode(F.array_distinct(F.split("text", r"[^\p{L}]+"))).alias("word"))
    words = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).filter(F.length("word") >= 3)
    starts = F.transform(F.sequence(F.lit(3), F.least(F.length("word"), F.lit(12))), lambda n: F.substring("word", F.lit(1), n))
    counts = words.select(F.explode(starts).alias("entry"), "bad", "good").groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    total = words.agg(F.sum("bad"), F.sum("good")).first()
    if not total[0] or not total[1]:
        return []
    ratio = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) + F.log(F.lit(total[1] / total[0]))
    error = 2 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    strong = counts.select("entry", (ratio - error).alias("toxic"), (ratio + error).alias("clean"))
    found = strong.filter(F.col("toxic") >= LEAST_WEIGHT).orderBy(F.desc("toxic"), "entry").limit(LEXICON_SIZE).collect()
    weights: dict[str, float] = {}
    for row in sorted(found, key=lambda r: len(r.entry)):
        shorter = max((weights.get(row.entry[:n], 0.0) for n in range(3, len(row.entry))), default=0.0)
        if row.toxic > shorter + 0.1:
            weights[row.entry] = row.toxic
    if not weights:
        return []
    entries = labelled.sparkSession.createDataFrame([(e,) for e in weights], "shorter string")
    harmless = strong.filter(F.col("clean") < 0).join(F.broadcast(entries), F.col("entry").startswith(F.col("shorter")))
    exceptions = harmless.select("entry", "clean").distinct().orderBy("clean", "entry").limit(LEXICON_SIZE).collect()
    return [*weights.items(), *((row.entry, 0.0) for row in exceptions if row.entry not in weights)]


def lexicon_hits(docs: DataFrame, lexicon: Lexicon, exceptions: Sequence[str] = ()) -> DataFrame:
    """For each row of doc_id and folded text: the summed weight of the entries
    found at word starts, how many different ones, and the number of words.
    Matches inside an exception phrase don't count."""
    entries = {**dict(lexicon), **{phrase: 0.0 for phrase in exceptions}} or {"\0": 0.0}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for entry, weight in entries.items():
            automaton.add_word(entry, (len(entry), weight))
        automaton.make_automaton()
        for part, _ in text_parts(batches):
            weights, kinds, words = [], [], []
            for text in part.column("text").to_pylist():
                at: dict[int, tuple[int, float]] = {}
                for end, (size, weight) in automaton.iter(text):
                    start = end - size + 1
                    if (not start or not text[start - 1].isalpha()) and size > at.get(start, (0, 0.0))[0]:
                        at[start] = (size, weight)
                total, found, harmless_until = 0.0, set(), 0
                for start, (size, weight) in sorted(at.items()):
                    if not weight:
                        harmless_until = max(harmless_until, start + size)
                    elif start >= harmless_until:
                        total += weight
                        found.add(text[start : start + size])
                weights.append(total)
                kinds.append(len(found))
                words.append(text.count(" ") + text.count("\n") + 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(weights, pa.float64()), pa.array(kinds, pa.int32()), pa.array(words, pa.int64())],
                ["doc_id", "weight", "kinds", "words"],
            )

    return docs.mapInArrow(hits, "doc_id long, weight double, kinds int, words long")


def evidence() -> list[Column]:
    """What the calibration weighs: total weight, weight by length, different entries."""
    return [F.log1p("weight"), F.log1p(F.col("weight") * 100 / (F.col("words") + 20)), F.log1p("kinds")]


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, exceptions: Sequence[str] = ()) -> DataFrame:
    """Score every document from 0 to 1, learning from ``labels`` (doc_id, toxic).

    Takes doc_id and text of ``docs``; other columns are never read. Returns
    doc_id, score, predicted (1 from ``threshold`` on), and the lexicon's
    weight, kinds and words behind it. Null and empty texts get the score of a
    text without entries. Labels that are null or fit no document are ignored;
    without a label of each kind, no text can be told apart and all score 0.
    The lexicon and calibration use at most TRAINING_ROWS labelled documents,
    chosen by a hash of doc_id; all documents are scored in full."""
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text"))
    known = labels.filter(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = texts.join(F.broadcast(chosen), "doc_id").cache()
    lexicon = learn_lexicon(sample.select("text", "toxic"))
    hits = lexicon_hits(texts, lexicon, exceptions)
    if lexicon:
        found = lexicon_hits(sample.select("doc_id", "text"), lexicon, exceptions).join(F.broadcast(chosen), "doc_id")
        rows = found.select(array_to_vector(F.array(*evidence())).alias("features"), "toxic")
        model = LogisticRegression(labelCol="toxic", maxIter=50, regParam=1e-4).fit(rows)
        logit = sum((F.lit(float(c)) * x for c, x in zip(model.coefficients, evidence())), F.lit(float(model.intercept)))
        score = 1 / (1 + F.exp(-logit))
    else:
        score = F.lit(0.0)
    sample.unpersist()
    scored = hits.withColumn("score", score)
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "weight", "kinds", "words")


def training_labels(labels: DataFrame) -> DataFrame:
    """Three quarters of the labels, by a checksum of the id; the rest is held out."""
    return labels.filter(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic is each document, by a lexicon learnt without the held-out quarter of labels?"""
    labels = training_labels(table(spark, tables_dir, "labels"))
    scored = score_toxicity(table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "weight", "kinds", "words")
