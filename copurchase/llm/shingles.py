"""Hashes of words and word shingles for many texts at once, in numpy."""

from __future__ import annotations

import hashlib

import numpy as np

#: White space that separates words: space, and tab to carriage return.
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Longer words get a hash of their own: sums modulo 2 ** 64 can be made to agree
#: for unlike strings of 1024 bytes and more.
LONG_WORD = 512


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Spans:
    """Hashes of spans values[start:end], the same wherever a span stands."""

    def __init__(self, values: np.ndarray):
        self.before = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.before[1:])
        self.back = powers(_INVERSE, len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.before[ends] - self.before[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def byte_spans(text: np.ndarray) -> Spans:
    return Spans(_BYTE[text])


def words(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and which text it belongs to. ``at`` holds
    where each text starts in ``text`` and where the last ends."""
    inside = np.zeros(len(text) + 1, bool)
    inside[:-1] = ~_SPACE[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside[:-1] & (edge[:-1] | ~np.concatenate([[False], inside[:-2]])))
    ends = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
    return starts, ends, np.searchsorted(at, starts, side="right") - 1


def shingle_sets(text: np.ndarray, at: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``size``
    words, A-Z in lower case. A text of fewer words has one shingle, the whole
    sequence; one without words has none."""
    starts, ends, owner = words(text, at)
    n_texts = len(at) - 1
    first = np.searchsorted(owner, np.arange(n_texts + 1))
    if not len(starts):
        return [np.zeros(0, np.uint64)] * n_texts
    lower = _LOWER[text]
    word = byte_spans(lower).hashes(starts, ends)
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        word[k] = int.from_bytes(hashlib.blake2b(lower[starts[k] : ends[k]].tobytes(), digest_size=8).digest(), "little")
    shingle = np.zeros(max(0, len(word) - size + 1), np.uint64)
    for place in range(size):
        shingle += word[place : place + len(shingle)] * _PLACE[place]
    shingle = mixed(shingle)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(shingle[a : b - size + 1]))
        elif b > a:
            short = (word[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mixed(short + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
