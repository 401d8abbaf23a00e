"""A lexicon of words as a minimal acyclic transducer, looked up many words at a time.

Words that end alike share the states of their endings, whatever they begin with.
Every arc carries a number, and the numbers along a word's path add up to its
place among the sorted words. What a word stands for is kept in tables by place.
States, arcs and tables are plain arrays in one file, which tasks map into memory
and so share between the Python workers of a machine."""

from __future__ import annotations

import io
import mmap

import numpy as np

from copurchase.llm.shingles import mixed

#: Longest word in bytes that a lexicon takes.
LONGEST = 64


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class HashTable:
    """Finds the slots of many keys at once. Keys are distinct and below the
    largest value of their type; one whose slot is taken moves to the next."""

    def __init__(self, slots: np.ndarray):
        self.slots, self.mask = slots, len(slots) - 1
        self.empty = np.iinfo(slots.dtype).max

    @classmethod
    def of(cls, keys: np.ndarray) -> tuple[HashTable, np.ndarray]:
        """A table of the keys, and each key's slot."""
        table = cls(np.full(1 << max(3, int(2 * len(keys) - 1).bit_length()), np.iinfo(keys.dtype).max, keys.dtype))
        at, pending = table._home(keys).astype(np.int64), np.arange(len(keys))
        slot = at.copy()
        while len(pending):
            own, key = at[pending], keys[pending]
            free = table.slots[own] == table.empty
            table.slots[own[free]] = key[free]
            placed = table.slots[own] == key
            slot[pending[placed]] = own[placed]
            pending = pending[~placed]
            at[pending] = (at[pending] + 1) & table.mask
        return table, slot

    def _home(self, keys: np.ndarray) -> np.ndarray:
        bits = 8 * keys.dtype.itemsize
        factor = keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)
        return (keys * factor) >> keys.dtype.type(bits - self.mask.bit_length())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1."""
        slot = self._home(keys).astype(np.int64)
        open_ = np.flatnonzero(self.slots[slot] != keys)
        while len(open_):
            free = self.slots[slot[open_]] == self.empty
            slot[open_[free]] = -1
            open_ = open_[~free]
            slot[open_] = (slot[open_] + 1) & self.mask
            open_ = open_[self.slots[slot[open_]] != keys[open_]]
        return slot


class Lexicon:
    """Words' places among all words, and any tables that go with them."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.arcs = HashTable(arrays["arcs"])
        self.target, self.gain, self.final = arrays["target"], arrays["gain"], arrays["final"]

    @classmethod
    def build(cls, words: list[bytes], **tables: np.ndarray) -> Lexicon:
        """Compile distinct ``words``, sorted by bytes, none empty or longer than
        :data:`LONGEST`."""
        data = np.frombuffer(b"".join(words), np.uint8)
        length = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(length) - length
        for salt in range(8):
            lexicon = cls(_minimal(data, start, length, salt) | tables)
            if np.array_equal(lexicon.find(data, start, start + length), np.arange(len(words))):
                return lexicon
        raise ValueError("words must be distinct, sorted and not empty")

    def find(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word text[start:end], or -1."""
        found = np.full(len(starts), -1, np.int64)
        word = np.flatnonzero(ends - starts <= LONGEST)
        at, end = starts[word], ends[word]
        state, place = np.zeros(len(word), np.uint32), np.zeros(len(word), np.uint32)
        while len(word):
            arc = self.arcs.find((state << np.uint32(8)) | text[at])
            state, place = self.target[arc], place + self.gain[arc]
            at += 1
            done = at == end
            whole = np.flatnonzero(done & (arc >= 0) & self.final[state])
            found[word[whole]] = place[whole]
            on = np.flatnonzero(~done & (arc >= 0))
            word, at, end, state, place = word[on], at[on], end[on], state[on], place[on]
        return found

    def to_bytes(self) -> bytes:
        """All arrays one after the other, behind a list of where they start."""
        parts, at = [], 0
        lines = []
        for name, array in self.arrays.items():
            lines.append(f"{name} {array.dtype.str} {len(array)} {at}")
            raw = array.tobytes()
            parts.append(raw + b"\0" * (-len(raw) % 64))
            at += len(parts[-1])
        head = "\n".join(lines).encode()
        return len(head).to_bytes(8, "little") + head + b"\0" * (-(8 + len(head)) % 64) + b"".join(parts)

    @classmethod
    def map_file(cls, path: str) -> Lexicon:
        with io.open(path, "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        size = int.from_bytes(data[:8], "little")
        base = 8 + size + -(8 + size) % 64
        arrays = {}
        for line in data[8 : 8 + size].decode().splitlines():
            name, kind, count, at = line.split(" ")
            arrays[name] = np.frombuffer(data, np.dtype(kind), int(count), base + int(at))
        return cls(arrays)


def _minimal(data: np.ndarray, start: np.ndarray, length: np.ndarray, salt: int) -> dict[str, np.ndarray]:
    """The arrays of the minimal automaton: first the tree of all words, then one
    state for all nodes with the same words below them."""
    node = np.zeros(len(start), np.int64)
    parents, labels, ends = [], [], []
    word, nodes = np.arange(len(start)), 1
    for depth in range(int(length.max(initial=0))):
        word = word[length[word] > depth]
        above, label = node[word], data[start[word] + depth]
        new = np.ones(len(word), bool)  # sorted words with the same beginning are neighbours
        new[1:] = (above[1:] != above[:-1]) | (label[1:] != label[:-1])
        node[word] = nodes - 1 + np.cumsum(new)
        parents.append(above[new])
        labels.append(label[new])
        nodes += int(new.sum())
        ends.append(node[word[length[word] == depth + 1]])
    none = np.zeros(0, np.int64)
    parent, label = np.concatenate([none, *parents]), np.concatenate([none.astype(np.uint8), *labels])
    final = np.zeros(nodes, bool)
    final[np.concatenate([none, *ends])] = True

    # Arc i leads to node i + 1, and children have higher numbers than parents.
    levels = np.concatenate([[0], np.cumsum([len(p) for p in parents])]).astype(np.int64)
    height, below = np.zeros(nodes, np.int64), final.astype(np.int64)
    for a, b in zip(levels[-2::-1], levels[:0:-1]):
        np.maximum.at(height, parent[a:b], height[a + 1 : b + 1] + 1)
        np.add.at(below, parent[a:b], below[a + 1 : b + 1])
    # Arcs of a node are neighbours and in order; each skips the words of those before it.
    skipped = np.cumsum(below[1:]) - below[1:]
    first = np.ones(len(parent), bool)
    first[1:] = parent[1:] != parent[:-1]
    gain = skipped - np.repeat(skipped[first], np.diff(np.append(np.flatnonzero(first), len(parent)))) + final[parent]

    state, kept, states = np.zeros(nodes, np.int64), [], 0
    by_height = np.argsort(height, kind="stable")
    edges = np.searchsorted(height[by_height], np.arange(height.max(initial=0) + 2))
    arcs_by_height = np.argsort(height[parent], kind="stable")
    arc_edges = np.searchsorted(height[parent][arcs_by_height], np.arange(height.max(initial=0) + 2))
    sign = mixed(final.astype(np.uint64) + np.uint64(2 * salt + 7))
    for level in range(len(edges) - 1):
        own, arcs = by_height[edges[level] : edges[level + 1]], arcs_by_height[arc_edges[level] : arc_edges[level + 1]]
        np.add.at(sign, parent[arcs], mixed(mixed((state[arcs + 1].astype(np.uint64) << np.uint64(8)) | label[arcs]) + np.uint64(salt)))
        _, one, same = np.unique(sign[own], return_index=True, return_inverse=True)
        state[own] = states + same
        kept.append(own[one])
        states += len(one)
    kept = np.concatenate(kept)
    # The first state is where words begin.
    state = (state - state[0]) % states
    own = np.zeros(nodes, bool)
    own[kept] = True
    arcs = np.flatnonzero(own[parent])
    table, slot = HashTable.of(((state[parent[arcs]] << 8) | label[arcs]).astype(np.uint32))
    target, gained = np.zeros((2, len(table.slots)), np.uint32)
    target[slot], gained[slot] = state[arcs + 1], gain[arcs]
    accepts = np.zeros(states, bool)
    accepts[state[kept]] = final[kept]
    return {"arcs": table.slots, "target": target, "gain": gained, "final": accepts}
