"""Byte-pair encoding against the tokenizer's own library, and the lexicon."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from copurchase.llm.byte_pairs import byte_pairs, decode_ids, encode_texts, share_lexicon
from copurchase.llm.lexicon import Lexicon

FOLDER = os.environ["TOKENIZER_DIR"]
PATH = f"{FOLDER}/byte_bpe_50k.json"
PARTS = ["'s", "'t", "'re", "'ll", "'", " ", "  ", "\n", "\t", "\xa0", "　", "a", "é", "1", "23", "!", "--", "<|endoftext|>", "中文", "😀", "\x1c", "\x85", "aaa", " the", "ing", "'S", "é"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts of awkward pieces, very long words, and null and empty ones."""
    rng = random.Random(8)
    out: dict[int, str | None] = {0: None, 1: "", 2: "a" * 5000, 3: "".join(rng.choice("abcdef") for _ in range(3000)), 4: "中文字" * 300}
    out |= {10 + i: "".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for i in range(600)}
    out |= {1000 + i: " ".join(rng.choice(["walking", "talking", "the", "Ünder", "x9"]) for _ in range(rng.randrange(300))) for i in range(50)}
    return out


def test_ids_and_texts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, ids int").repartition(3)
    for one_in in (1, 50, 2_000_000):  # a lexicon of nothing, of few and of all words
        got = {r.doc_id: (list(r.ids), r.text) for r in decode_ids(encode_texts(docs, PATH, share_lexicon(docs, PATH, one_in)), PATH).collect()}
        ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
        assert got == {i: (ids[i], library.decode(ids[i], skip_special_tokens=False)) for i in texts}
    nothing = docs.limit(0)
    assert decode_ids(encode_texts(nothing, PATH, share_lexicon(nothing, PATH)), PATH).count() == 0


def test_ids_that_spell_no_text_decode_as_in_the_library(spark):
    library, rng = Tokenizer.from_file(PATH), random.Random(2)
    rows = [(i, [rng.randrange(50257) if rng.random() < 0.3 else rng.randrange(256) for _ in range(20)]) for i in range(200)] + [(-1, None)]
    got = {r.doc_id: r.text for r in decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), PATH).collect()}
    assert got == {i: library.decode(ids or [], skip_special_tokens=False) for i, ids in rows}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_splits_as_in_the_library(name):
    path, rng = f"{FOLDER}/{name}", random.Random(5)
    library, rules = Tokenizer.from_file(path), byte_pairs(path)
    texts = [f"x{chr(c)}y {chr(c)}1" for c in [*range(1, 0x3400), *range(0xA000, 0xABFF), *range(0xFE00, 0x10800), *range(0x1F300, 0x1F700)]]
    texts += ["".join(rng.choice([*PARTS, "ΟΔΟΣ", "İ", "É", "<|ENDOFTEXT|>", "<|startoftext|>"]) for _ in range(rng.randrange(40))) for _ in range(3000)]
    none = Lexicon.build([], ids=np.zeros(0, np.int32), id_start=np.zeros(0, np.int64), id_count=np.zeros(0, np.uint8))
    ids, first = rules.encode(*rules.prepare(pa.RecordBatch.from_pydict({"text": texts})), none)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    wrong = [t for t, a, b, w in zip(texts, first[:-1], first[1:], want) if ids[a:b].tolist() != w]
    assert not wrong, wrong[:5]


def test_words_that_end_alike_share_states(tmp_path):
    stems, ends = ["walk", "talk", "jump", "laugh"], ["", "ed", "ing", "ings", "s"]
    words = sorted((s + e).encode() for s in stems for e in ends)
    lexicon = Lexicon.build(words, value=np.arange(20))
    # Stems end in k, p and h, which share one state with all endings.
    assert len(lexicon.final) < 24
    (tmp_path / "words").write_bytes(lexicon.to_bytes())
    mapped = Lexicon.map_file(str(tmp_path / "words"))
    asked = [*words, b"walke", b"walkedx", b"w", b"x" * 100]
    ends_at = np.cumsum([len(w) for w in asked])
    found = mapped.find(np.frombuffer(b"".join(asked), np.uint8), ends_at - [len(w) for w in asked], ends_at)
    assert found.tolist() == [*range(20), -1, -1, -1, -1] and mapped.arrays["value"].tolist() == list(range(20))
    with pytest.raises(ValueError):
        Lexicon.build([b"a", b"a"])
