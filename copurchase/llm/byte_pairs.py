"""Byte-pair encoding of whole texts and back, from a tokenizer file.

Most of a corpus consists of few different words. They are counted over all
texts, encoded once, and compiled into a lexicon (:mod:`copurchase.llm.lexicon`)
whose entries stand for their ids. Every other word is merged pair by pair when
it comes up, so the lexicon decides only how fast a text is encoded."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.batches import text_bytes, text_parts, use_small_batches
from copurchase.llm.encoders import WORDS_ONLY, read_tokenizer
from copurchase.llm.lexicon import LONGEST, Lexicon, ragged
from copurchase.llm.merges import Merges, byte_of
from copurchase.sources.storage import share_file, stored
from copurchase.sources.tables import table

#: A word gets into the lexicon if at least one in this many words is it, which
#: also bounds the lexicon's size.
ONE_IN = 2_000_000

#: Bytes of text whose words are counted together before Spark adds the counts up.
COUNTED_BYTES = 1 << 22

SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)

#: A special token in a text is replaced by one byte from here on, which no UTF-8 has.
MARK = 0xF8


def character_blocks(first: int) -> Iterator[list[int]]:
    """All characters from ``first`` on but surrogates, a few thousand at a time: a
    tokenizer's library takes some hundred bytes for each character of a text."""
    for start in range(first, 0x110000, 1 << 14):
        if block := [c for c in range(start, min(start + (1 << 14), 0x110000)) if not 0xD800 <= c < 0xE000]:
            yield block


def character_classes(split: Callable[[str], list], keeps_space: bool) -> np.ndarray:
    """How a tokenizer's own splitter sees each character: as white space, letter,
    number or other. It keeps runs of one class together, so a text of all
    characters in order shows where the class changes."""
    classes = np.full(0x110000, SPACE, np.uint8)
    for known in character_blocks(33):
        for _, (start, end) in split("".join(map(chr, known))):
            one = chr(known[start])
            kinds = [kind for kind, sample in ((LETTER, "a"), (OTHER, "!"), (NUMBER, "1")) if len(split(sample + one)) == 1]
            classes[known[start] : known[end - 1] + 1] = kinds[0] if kinds else SPACE if keeps_space else NUMBER
    for c in range(33):
        classes[c] = OTHER if len(split("!" + chr(c))) == 1 and split("!" + chr(c))[0][1][1] == 2 else SPACE
    return classes


def newer_forms(normalize: Callable[[str], str]) -> dict[int, str]:
    """What a tokenizer's library makes of characters that Python doesn't know yet."""
    forms = {}
    for block in character_blocks(0):
        unknown = [chr(c) for c in block if unicodedata.category(chr(c)) == "Cn"]
        forms |= {ord(c): form for c, form in zip(unknown, normalize("|".join(unknown)).split("|")) if c != form}
    return forms


class BytePairs:
    """A tokenizer file's rules as arrays. Two kinds are known: those that keep
    white space, where one space joins the word after it, and those that take
    composed lower-case text and keep words, single digits and symbols only."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec.get("added_tokens", [])
        plain = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges", "byte_fallback"))
        whole = len(added) <= 256 - MARK and not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
        self.keeps_space = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not spec["normalizer"]
        words_only = split.get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex") == WORDS_ONLY
        normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if not (model["type"] == "BPE" and plain and whole and (self.keeps_space or words_only and normal == ["NFC", "Replace", "Lowercase"])):
            raise ValueError("not a tokenizer of a known kind")
        self.classes = character_classes(Tokenizer.from_str(content).pre_tokenizer.pre_tokenize_str, self.keeps_space)
        self.newer = {} if self.keeps_space else newer_forms(Tokenizer.from_str(content).normalizer.normalize_str)
        # No text has one of them without a byte from this on.
        self.newer_lead = min((chr(c).encode()[0] for c in self.newer), default=256)
        self.merges, ids, byte = Merges(model), model["vocab"], byte_of()
        self.special = {t["content"]: t["id"] for t in sorted(added, key=lambda t: -len(t["content"]))}
        self.mark = {token: bytes([MARK + k]) for k, token in enumerate(self.special)}
        spelled = {i: bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode() for token, i in ids.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        length = np.array([len(t) for t in tokens], np.int64)
        self.spelling = np.frombuffer(b"".join(tokens), np.uint8)
        self.spelling_at, self.spelling_length = np.cumsum(length) - length, length

    def prepare(self, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a part's texts as the rules take them, with special tokens
        marked, and where each text starts and the last ends."""
        text, at = text_bytes(part)
        data = text.tobytes()
        if self.keeps_space and not any(token.encode() in data for token in self.special):
            return text, at
        newer = bool((text >= self.newer_lead).any())
        marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile(r"(?!)")
        texts = [b"".join(self.mark.get(piece) or self._normal(piece, newer) for piece in marks.split(t or "")) for t in part.column("text").to_pylist()]
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    def _normal(self, text: str, newer: bool) -> bytes:
        if self.keeps_space:
            return text.encode()
        if not text.isascii():
            # A sigma has no other form at the end of a word, unlike in Python.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
            text = text.translate(self.newer) if newer else text
        return text.lower().encode()

    def words(self, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of prepared texts starts and ends.

        Where white space is kept, one space joins the word after it, and longer
        white space leaves its last character to stand before the word. Endings
        such as 's stand alone."""
        n = len(text)
        kind = self.classes[:256][text]
        kind[text >= MARK] = SPECIAL
        lead = np.flatnonzero((text >= 0xC0) & (text < MARK))
        two, three = text[lead] < 0xE0, text[lead] < 0xF0
        first, *follow = [text[np.minimum(lead + k, n - 1)].astype(np.int64) & 0x3F for k in range(4)]
        code = (first & 7) << 18 | follow[0] << 12 | follow[1] << 6 | follow[2]
        code = np.where(two, (first & 31) << 6 | follow[0], np.where(three, (first & 15) << 12 | follow[0] << 6 | follow[1], code))
        own = self.classes[code]
        for k, some in ((0, slice(None)), (1, slice(None)), (2, ~two), (3, ~three)):
            kind[lead[some] + k] = own[some]

        edge = np.zeros(n + 3, bool)
        edge[at] = True
        starts = edge[:n] | (kind == SPECIAL)
        starts[1:] |= kind[1:] != kind[:-1]
        if self.keeps_space:
            after = np.flatnonzero(starts[1:] & ~edge[1:n] & (kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != SPECIAL)) + 1
            starts[after[text[after - 1] == 0x20]] = False
            last = after - 1
            for _ in range(3):
                last = last - ((text[last] & 0xC0) == 0x80)
            starts[last] = True
        else:
            starts |= (kind == NUMBER) & ((text & 0xC0) != 0x80)

        quote = np.flatnonzero((text == 0x27) & starts & ~edge[1 : n + 1])
        padded = np.append(text, np.zeros(2, np.uint8))
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = ~edge[quote + 2] & (((one == 0x72) | (one == 0x76)) & (two == 0x65) | (one == 0x6C) & (two == 0x6C))
        starts[quote[short | long] + 1] = False
        beyond = np.concatenate([quote[short] + 2, quote[long] + 3])
        starts[beyond[beyond < n]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], n)
        kept = slice(None) if self.keeps_space else kind[starts] != SPACE
        return starts[kept], ends[kept]

    def encode(self, text: np.ndarray, at: np.ndarray, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """The ids of prepared texts, and where each text's ids start and the last's end."""
        starts, ends = self.words(text, at)
        special = text[starts] >= MARK
        place = np.where(special, -1, lexicon.find(text, starts, ends))
        known, new = place >= 0, (place < 0) & ~special
        merged, count = self.merges(text, starts[new], ends[new])
        length = np.ones(len(starts), np.int64)
        length[known], length[new] = lexicon.arrays["id_count"][place[known]], count
        to = np.cumsum(length) - length
        ids = np.empty(int(length.sum()), np.int32)
        ids[ragged(to[known], length[known])] = lexicon.arrays["ids"][ragged(lexicon.arrays["id_start"][place[known]], length[known])]
        ids[ragged(to[new], count)] = merged
        ids[to[special]] = np.array([*self.special.values(), 0])[text[starts[special]] - MARK]
        return ids, np.append(to, len(ids))[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids spell."""
        return self.spelling[ragged(self.spelling_at[ids], self.spelling_length[ids])]


@lru_cache(maxsize=2)
def byte_pairs(tokenizer: str) -> BytePairs:
    """The rules of a tokenizer file. The session's driver reads it and sends the
    rules (a few MB) along with the functions, so executors need no file."""
    return BytePairs(read_tokenizer(tokenizer))


@lru_cache(maxsize=2)
def mapped_lexicon(name: str) -> Lexicon:
    return Lexicon.map_file(SparkFiles.get(name))


def frequent_words(docs: DataFrame, rules: BytePairs, one_in: int = ONE_IN) -> list[bytes]:
    """The words that make up at least one in ``one_in`` of all words, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_parts(batches, most=COUNTED_BYTES):
            text, at = rules.prepare(part)
            starts, ends = rules.words(text, at)
            length = ends - starts
            fits = (text[starts] < MARK) & (length <= LONGEST)
            offsets = np.concatenate([[0], np.cumsum(length[fits])]).astype(np.int32)
            letters = text[ragged(starts[fits], length[fits])]
            words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            word, n = words.value_counts().flatten()
            yield pa.RecordBatch.from_arrays([word, n], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.binary()), pa.array([len(starts)])], ["word", "n"])

    # The row without a word counts them all.
    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    total = counts.where("word IS NULL").first()
    often = counts.where(F.col("word").isNotNull() & (F.col("n") * one_in >= (total["n"] if total else 0)))
    return sorted(bytes(r["word"]) for r in often.select("word").collect())


def share_lexicon(docs: DataFrame, tokenizer: str, one_in: int = ONE_IN) -> str:
    """Compile the frequent words of ``docs`` with their ids and send the file to
    all executors. Returns its name for :func:`encode_texts`."""
    use_small_batches(docs.sparkSession)
    rules = byte_pairs(tokenizer)
    words = frequent_words(docs, rules, one_in)
    length = np.array([len(w) for w in words], np.int64)
    end = np.cumsum(length)
    ids, count = rules.merges(np.frombuffer(b"".join(words), np.uint8), end - length, end)
    lexicon = Lexicon.build(words, ids=ids.astype(np.int32), id_start=np.cumsum(count) - count, id_count=count.astype(np.uint8))
    return share_file(docs.sparkSession, "lexicon", lexicon.to_bytes())


def encode_texts(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """Each document's token ids: ``doc_id, ids``.

    Takes doc_id and text; other columns are ignored, whatever their names. Null
    and empty texts have no ids. Special tokens in a text are found as the
    tokenizer's library finds them; none are added. One row for each input row,
    repeated ids included; an empty table gives an empty result."""
    use_small_batches(docs.sparkSession)
    rules = byte_pairs(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = mapped_lexicon(lexicon)
        for part, _ in text_parts(batches):
            ids, at = rules.encode(*rules.prepare(part), words)
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The texts that token ids spell: ``doc_id, ids, text``. Null ids give an
    empty text; bytes that are no UTF-8 become U+FFFD, as in the library."""
    rules = byte_pairs(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            size = np.concatenate([[0], np.cumsum(rules.spelling_length[ids])])[np.concatenate([[0], np.cumsum(count)])]
            data = rules.decode(ids).tobytes()
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(size[:-1].tolist(), size[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs, tokenizer = table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode_ids(encode_texts(docs, tokenizer, share_lexicon(docs, tokenizer)), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
