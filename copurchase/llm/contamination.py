"""Benchmark questions that turn up in a corpus, re-parameterised ones included.

Texts become templates: numbers, names and the units after numbers are replaced
by typed placeholders. Windows of template words are joined by their hashes, and
the values that fill the placeholders must correspond one to one, so that a
question with other numbers is found, and a chance likeness is not."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.batches import text_bytes, text_parts, use_small_batches
from copurchase.llm.shingles import Spans, byte_spans, mixed
from copurchase.sources.tables import table

#: Words that are units if they follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg t oz lb lbs gram grams kilogram kilograms ton tons tonnes pound pounds ounce ounces ml cl l liter liters litre litres gallon gallons "
    "ms s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents usd eur gbp degree degrees celsius fahrenheit mph kmh watt watts volt volts"
).split()

#: Template words in a window, and how many of them at least are no placeholders.
WINDOW = 8
LEAST_WORDS = 4

#: Slots of the filter that window hashes of the corpus pass before they are joined.
FILTER_SLOTS = 1 << 20

_PLACEHOLDER = np.random.default_rng(7).integers(1, 2**63, 4, dtype=np.uint64)
_ORDER = np.random.default_rng(11).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_WORD = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_STOP = np.isin(_BYTES, list(b".!?:\n\r\"|"))


def _unit_hashes() -> np.ndarray:
    ends = np.cumsum([len(u) for u in UNITS])
    return byte_spans(np.frombuffer("".join(UNITS).encode(), np.uint8)).hashes(np.append(0, ends[:-1]), ends)


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FILTER_SLOTS)).astype(np.int64)


def word_places(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of many texts start and end, and their texts' bytes with two
    more. Words are letters and digits; digits with points or commas between them
    are one number."""
    data = np.concatenate([text, np.zeros(2, np.uint8)])
    inside = _WORD[data]
    joint = np.flatnonzero(((data[1:-1] == 46) | (data[1:-1] == 44)) & _DIGIT[data[:-2]] & _DIGIT[data[2:]]) + 1
    inside[joint] = True
    inside[len(text) :] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    return starts, np.flatnonzero(inside[:-1] & (edge[1:-1] | ~inside[1:])) + 1, data


def template(text: np.ndarray, at: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The template words of many texts: hash, hash of the value behind a
    placeholder (0: an ordinary word), and the text's number.

    Case and punctuation don't count. A name is a word with a capital first and a
    small letter next. One that starts a sentence is a name unless its slot in
    ``ordinary`` says that it is also written small."""
    starts, ends, data = word_places(text, at)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = byte_spans(_LOWER[text]).hashes(starts, ends)
    owner = np.searchsorted(at, starts, side="right") - 1
    number = _DIGIT[data[starts]]
    unit = np.concatenate([[False], number[:-1]]) & np.isin(value, _unit_hashes())
    stops = np.cumsum(np.concatenate([[0], _STOP[data]]))
    follows = np.concatenate([[0], ends[:-1]])
    opens = (stops[starts] > stops[follows]) | np.concatenate([[True], owner[1:] != owner[:-1]])
    second = data[starts + 1]
    name = _UPPER[data[starts]] & (((second >= 97) & (second < 123)) | (second >= 128)) & ~(opens & ordinary[slot(value)])
    kind = np.select([number, unit, name], [1, 2, 3], 0)
    return np.where(kind > 0, _PLACEHOLDER[kind], value), np.where(kind > 0, value, np.uint64(0)), owner


def ordinary_words(texts: DataFrame) -> np.ndarray:
    """The hash slots of all words that the texts hold in small letters."""

    def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches):
            text, at = text_bytes(part)
            starts, ends, data = word_places(text, at)
            low = ~(_UPPER | _DIGIT)[data[starts]]
            if low.any():
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(slot(byte_spans(_LOWER[text]).hashes(starts[low], ends[low]))))], ["slot"])

    known = np.zeros(FILTER_SLOTS, bool)
    known[[row.slot for row in texts.select("text").mapInArrow(small, "slot long").distinct().collect()]] = True  # FILTER_SLOTS numbers at most
    return known


def template_windows(texts: DataFrame, key: str, ordinary: np.ndarray, only: np.ndarray | None = None, sizes: list[int] | None = None) -> DataFrame:
    """Windows of each text's template: the text's key and hash, the window's hash,
    its place, its number of words, how many the text has, and the values in its
    placeholders.

    A text that is too short for a window, or has too few ordinary words in each,
    gets one window over all its words. That one's hash covers the values, too, so
    it only meets the same words with the same values. With ``sizes``, each text
    gets all such windows of these numbers of words instead. ``only`` marks the hash
    slots that are wanted."""

    def wanted(hashes: np.ndarray) -> np.ndarray:
        return np.ones(len(hashes), bool) if only is None else only[slot(hashes)]

    def whole(word: np.ndarray, value: np.ndarray, owner: np.ndarray, first: np.ndarray, served: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | np.ndarray]]:
        """Hashes, first words and sizes of the windows that cover values."""
        spans = Spans(np.where(value > 0, value, word))
        if sizes is None:
            count = np.diff(first)
            left = np.flatnonzero((count > 0) & ~np.isin(np.arange(len(count)), served))
            yield spans.hashes(first[left], first[left + 1]), first[left], count[left]
        for size in sizes or []:
            starts = np.flatnonzero(owner[: max(0, len(owner) - size + 1)] == owner[size - 1 :])
            hashes = spans.hashes(starts, starts + size)
            good = wanted(hashes)
            yield hashes[good], starts[good], size

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches):
            word, value, owner = template(*text_bytes(part), ordinary)
            n = max(0, len(word) - WINDOW + 1)
            total, plain = np.zeros(n, np.uint64), np.zeros(n, np.int8)
            for place in range(WINDOW):
                total += word[place : place + n] * _ORDER[place]
                plain += value[place : place + n] == 0
            total = mixed(total)
            found = np.flatnonzero((owner[:n] == owner[WINDOW - 1 :][:n]) & (plain >= LEAST_WORDS) & wanted(total))
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            values = [[int(v) for v in value[i : i + WINDOW].view(np.int64) if v] for i in found]
            hashes, size = [total[found]], [np.full(len(found), WINDOW)]
            places = [found]
            for h, start, words in whole(word, value, owner, first, owner[found]):
                hashes.append(h)
                places.append(start)
                size.append(np.broadcast_to(words, len(h)))
                values += [[]] * len(h)
            found, size = np.concatenate(places), np.concatenate(size)
            text = owner[found]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(key).take(pa.array(text)),
                    part.column("text_id").take(pa.array(text)),
                    pa.array(np.concatenate(hashes).view(np.int64)),
                    pa.array(found - first[text]),
                    pa.array(size),
                    pa.array(first[text + 1] - first[text] - size + 1),
                    pa.array(values, pa.list_(pa.int64())),
                ],
                [key, "text_id", "hash", "place", "size", "windows", "values"],
            )

    schema = f"{key} long, text_id long, hash long, place long, size long, windows long, values array<long>"
    return texts.select(F.col(key).cast("long"), "text", F.xxhash64("text").alias("text_id")).mapInArrow(windows, schema)


def passage(matches: list[tuple], plain: list[tuple], reach: tuple[float, float]) -> tuple[set, bool, int, int] | None:
    """One passage of a document that follows an item: the windows it holds, whether
    its values are the item's own, and its first and last window's place. None if
    its values don't correspond one to one.

    ``matches`` are windows with values (distance from the passage's alignment,
    place in the document, place in the item, hash, own values, values found), and
    each place counts once, with the nearest. ``plain`` are windows without values
    (place, hash), which count if their place is within ``reach``."""
    held, places, used, ours, theirs = set(), [], set(), {}, {}
    for _, place, own_place, window, own, values in sorted(matches):
        if (0, place) in used or (1, own_place) in used:
            continue
        used |= {(0, place), (1, own_place)}
        held.add(window)
        places.append(place)
        for a, b in zip(own, values):
            if ours.setdefault(a, b) != b or theirs.setdefault(b, a) != a:
                return None
    for place, window in plain[bisect_left(plain, (reach[0],)) : bisect_left(plain, (reach[1] + 1,))]:
        held.add(window)
        places.append(place)
    return held, all(a == b for a, b in ours.items()), min(places), max(places)


def best_passage(found: list[dict], n: int) -> tuple[int, bool, int, int] | None:
    """Of a text's windows that an item of ``n`` windows has too, those of the
    passage that holds most: how many, whether exact, first and last place.

    A passage may shift against the item by half the item's length, as inserted
    words and longer names do. Pieces that lie farther apart count as one passage,
    too, if their values agree."""
    plain = sorted((m["place"], m["hash"]) for m in found if not m["values"])
    matches = sorted((m["place"] - own["place"], m["place"], own["place"], m["hash"], own["values"], m["values"]) for m in found if m["values"] for own in m["own"])
    shifts = [m[0] for m in matches]
    slack = (n + WINDOW) // 2
    passages = []
    for shift in sorted(set(shifts)):
        near = matches[bisect_left(shifts, shift - slack) : bisect_right(shifts, shift + slack)]
        passages.append(passage([(abs(m[0] - shift), *m[1:]) for m in near], plain, (shift - slack, shift + n + slack)))
    middle = max(Counter(shifts).items(), key=lambda c: c[1])[0] if shifts else 0
    passages.append(passage([(abs(m[0] - middle), *m[1:]) for m in matches], plain, (-inf, inf)))
    judged = [(len(p[0]), *p[1:]) for p in passages if p]
    return max(judged, key=lambda p: p[:2]) if judged else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cover: float = 0.5) -> DataFrame:
    """Documents that hold ``least_cover`` or more of a benchmark item's template.

    Takes doc_id and text, and item_id and text; other columns are ignored,
    whatever their names. Returns doc_id, item_id, and of the passage that holds
    most of the item: cover (its share of the item's windows), exact (all
    placeholders hold the item's own values) and the first and last word. Values
    are compared within a passage, so a document may hold an item several times,
    each time with others. Items too short for a window, or made mostly of values,
    are found as exact copies only. A word that opens a sentence is taken for a name
    unless the benchmark also writes it small. Texts without words, null ones included, match
    nothing; repeated rows give one result. If either table is empty, so is the
    result."""
    use_small_batches(docs.sparkSession)
    ordinary = ordinary_words(benchmark)
    items = template_windows(benchmark, "item_id", ordinary)
    slots = items.select(F.pmod("hash", F.lit(FILTER_SLOTS)).alias("slot")).distinct().collect()  # FILTER_SLOTS numbers at most
    only = np.zeros(FILTER_SLOTS, bool)
    only[[row.slot for row in slots]] = True
    sizes = [row.size for row in items.filter("windows = 1 and size(values) = 0").select("size").distinct().collect()]
    items = items.groupBy("item_id", "hash").agg(F.max("windows").alias("n"), F.max("size").alias("words"), F.collect_set(F.struct("place", "values")).alias("own"))
    kinds = items.groupBy("item_id").agg(F.count("*").alias("kinds"), F.max("n").alias("n"), F.max("words").alias("words"))
    found = template_windows(docs, "doc_id", ordinary, only, sizes).join(items.drop("n", "words").join(kinds, "item_id"), "hash")
    matches = found.groupBy("doc_id", "item_id").agg(
        F.max("kinds").alias("kinds"),
        F.max("n").alias("n"),
        F.max("words").alias("words"),
        F.collect_set(F.struct("text_id", "hash", "place", "values", "own")).alias("found"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                texts = defaultdict(list)  # an id may stand on several texts
                for m in row["found"]:
                    texts[m["text_id"]].append(m)
                best = max((p for t in texts.values() if (p := best_passage(t, row["n"]))), key=lambda p: p[:2], default=None)
                if best and best[0] / row["kinds"] >= least_cover:
                    rows.append((row["doc_id"], row["item_id"], best[0] / row["kinds"], best[1], best[2], best[3] + row["words"] - 1))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.bool_(), pa.int64(), pa.int64())
            names = ["doc_id", "item_id", "cover", "exact", "first_word", "last_word"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    enough = F.size(F.array_distinct("found.hash")) / F.col("kinds") >= least_cover
    return matches.filter(enough).mapInArrow(judge, "doc_id long, item_id long, cover double, exact boolean, first_word long, last_word long")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark questions, as they are or with other values?"""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
