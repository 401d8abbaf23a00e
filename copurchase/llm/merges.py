"""Merging byte pairs for many words at the same time."""

from __future__ import annotations

import heapq

import numpy as np

from copurchase.llm.lexicon import HashTable, ragged

#: Longer words are merged one by one instead of all together.
LONG_WORD = 256


def byte_of() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary. Bytes
    without a visible character of their own are written as those from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """The merges of a byte-level vocabulary: called with words, it gives their ids."""

    def __init__(self, model: dict):
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.byte_id, self.last_id = np.zeros((2, 256), np.int64)
        for char, b in byte_of().items():
            self.byte_id[b], self.last_id[b] = ids[char], ids[char + suffix]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (np.array([ids[t] for t in column], np.int64) for column in zip(*[(a, b, a + b) for a, b in pairs]))
        self.size, self.never = max(ids.values()) + 1, len(pairs)
        made = np.full(self.size, -1, np.int64)
        made[merged] = np.arange(len(pairs))
        if (made[left] >= np.arange(len(pairs))).any() or (made[right] >= np.arange(len(pairs))).any():
            raise ValueError("a merge comes before those that make its parts")
        self.pairs, slot = HashTable.of((left * self.size + right).astype(np.uint64))
        # By slot: when a pair merges. By that: what it becomes.
        self.rank, self.merged = np.full(len(self.pairs.slots), self.never, np.int32), merged.astype(np.int32)
        self.rank[slot] = np.arange(len(pairs))

    def __call__(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word text[start:end], one after the other, and how many
        each word has. All words take their next merge at the same time."""
        length = ends - starts
        symbol, word = self.byte_id[text[ragged(starts, length)]], np.repeat(np.arange(len(starts)), length)
        filled = np.flatnonzero(length)
        symbol[np.cumsum(length)[filled] - 1] = self.last_id[text[ends[filled] - 1]]
        long = length > LONG_WORD
        done = [(np.full(len(ids), w), ids) for w in np.flatnonzero(long) for ids in [self._merge_long(symbol[word == w])]]
        symbol, word = symbol[~long[word]], word[~long[word]]
        while len(symbol):
            rank = np.full(len(symbol), self.never, np.int32)
            rank[:-1] = np.where(word[1:] == word[:-1], self._ranks(symbol[:-1], symbol[1:]), self.never)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            whole = least == self.never
            done.append((word[whole], symbol[whole]))
            at = np.flatnonzero((rank == least) & ~whole)
            # Of pairs that overlap, as in a a a, every other one merges.
            run = np.diff(at, prepend=-2) != 1
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = ~whole
            keep[at + 1] = False
            symbol, word = symbol[keep], word[keep]
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
        owner, ids = (np.concatenate(column) for column in zip(*done))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(starts))

    def _merge_long(self, symbol: np.ndarray) -> np.ndarray:
        """The same for one long word, with its pairs in a heap."""
        ids, n = symbol.tolist(), len(symbol)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(self._ranks(symbol[:-1], symbol[1:]).tolist()) if r < self.never]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (r := int(self._ranks(np.array([ids[x]]), np.array([ids[y]]))[0])) < self.never:
                    heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair merges, or ``never``."""
        slot = self.pairs.find((left * self.size + right).astype(np.uint64))
        return np.where(slot >= 0, self.rank[slot], self.never)
