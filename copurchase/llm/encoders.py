"""Token ids and token counts of whole texts, for use inside Arrow functions.

A tokenizer file of the ``tokenizers`` library splits a text into pre-tokens
and encodes each of them on its own. Texts can therefore be cut at pre-token
boundaries that hold for any text, and each distinct piece needs encoding only
once. Natural text repeats its words, so a bounded table of known pieces does
most of the work and the library is called for new pieces alone."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Unicode's White_Space characters, as a regular-expression class body.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"

#: Characters that are letters, and ASCII punctuation without the apostrophe
#: (which contractions start with), for any Unicode version.
LETTERS = "A-Za-zÀ-ÖØ-öø-ſ"
MARKS = r"!-&(-/:-@\[-`{-~"

#: The split pattern of tokenizers that keep words and symbols and drop white space.
WORDS_ONLY = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Entries that each of a worker's two tables keeps; at this number it starts anew.
KNOWN_PIECES = 800_000

#: Characters of a long text that are cut into pieces at a time.
CHUNK_CHARS = 1 << 20


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content (a few MB). The session's driver reads it and
    sends it along with the functions, so executors need no file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@dataclass(frozen=True)
class Cuts:
    """Where a tokenizer lets a text be cut without changing its tokens."""

    runs: re.Pattern[str]  # cheap to find: up to the next white space
    pieces: re.Pattern[str]  # the same, cut further at plain words and punctuation


def safe_cuts(spec: dict) -> Cuts | None:
    """The cuts that are safe for a tokenizer file, or None if none is known.

    Byte-level tokenizers let one space join the word after it; tokenizers that
    keep only words and symbols drop white space. Plain words and runs of
    punctuation stand alone where the next character surely starts a new
    pre-token; anything else reaches to the next white space."""
    pre, norm = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    first = pre.get("pretokenizers", [pre])[0]
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and not norm:
        lead, rest = " ?", f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
    elif first.get("type") == "Split" and first.get("invert") and first["pattern"].get("Regex") == WORDS_ONLY:
        lead, rest = "", ""
    else:
        return None
    run = f"{lead}[^{WHITE_SPACE}]+{rest}"
    letters = f"{lead}[{LETTERS}]++(?=[{MARKS}{WHITE_SPACE}]|\\Z)"
    marks = f"{lead}[{MARKS}]++(?=[{LETTERS}{WHITE_SPACE}]|\\Z)"
    return Cuts(re.compile(run), re.compile(f"{letters}|{marks}|{run}"))


def count(ids: list[int]) -> int:
    return len(ids)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, dtype="<u4").tobytes()


class PieceEncoder:
    """Encodes texts piece by piece. ``value`` (``count`` or ``packed``) says
    what is kept of the ids; a text's result is the sum of its pieces'."""

    def __init__(self, content: str, value: Callable[[list[int]], int | bytes]):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.total = sum if value is count else b"".join
        self.cuts = safe_cuts(spec)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.runs: dict[str, int | bytes] = {}
        self.pieces: dict[str, int | bytes] = {}

    def __call__(self, text: str) -> int | bytes:
        """Special strings are found in a text before anything else, so a text
        that holds one is given to the library whole."""
        if self.cuts is None or any(s in text for s in self.special):
            return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return self.total(self._chunk(chunk) for chunk in chunks(text))

    def _chunk(self, text: str) -> int | bytes:
        runs = self.cuts.runs.findall(text)
        try:
            return self.total(map(self.runs.__getitem__, runs))
        except KeyError:
            pass
        new = set(runs).difference(self.runs)
        if len(self.runs) + len(new) > KNOWN_PIECES:
            self.runs, new = {}, set(runs)
        cut = {run: self.cuts.pieces.findall(run) for run in new}
        self._learn({piece for pieces in cut.values() for piece in pieces})
        for run, pieces in cut.items():
            self.runs[run] = self.total(map(self.pieces.__getitem__, pieces))
        return self.total(map(self.runs.__getitem__, runs))

    def _learn(self, pieces: set[str]) -> None:
        if len(self.pieces) + len(pieces) > KNOWN_PIECES:
            self.pieces = {}
        new = list(pieces.difference(self.pieces))
        for piece, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.pieces[piece] = self.value(encoded.ids)


def chunks(text: str) -> Iterator[str]:
    """A text in parts of about CHUNK_CHARS, cut before single spaces between words."""
    start, gap = 0, re.compile(f"(?<=[^{WHITE_SPACE}]) (?=[^{WHITE_SPACE}])")
    while len(text) - start > CHUNK_CHARS and (cut := gap.search(text, start + CHUNK_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=4)
def encoder(content: str, value: Callable[[list[int]], int | bytes]) -> PieceEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
    return PieceEncoder(content, value)
