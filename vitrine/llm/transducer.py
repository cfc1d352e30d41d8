"""A minimal acyclic transducer from words to id sequences.

States that accept the same endings with the same outputs are one state, so
common suffixes are stored once.  Each transition carries the number of words
that come before it; the sum along a word's path is its place in the sorted
word list, which selects its ids.  The whole automaton is a few arrays in one
file image, used in place through a memory map; only the labels, a byte each,
are copied, since bytes are searched fastest.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


def compile_words(entries: dict[bytes, list[int]]) -> bytes:
    """The file image for ``entries``; built from sorted words in one pass."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (accepts, ((byte, target), ...))

    def freeze(open_state: list) -> int:
        key = (open_state[0], tuple(open_state[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    path, last = [[False, []]], b""
    for word in [*words, None]:
        common = 0
        if word is not None:
            while common < min(len(word), len(last)) and word[common] == last[common]:
                common += 1
        while len(path) > common + 1:
            done = freeze(path.pop())
            path[-1][1].append((last[len(path) - 1], done))
        if word is not None:
            path += [[False, []] for _ in word[common:]]
            path[-1][0], last = True, word
    root = freeze(path[0])

    below = np.zeros(len(states), np.int64)  # words accepted from a state on; targets come first
    first, labels, targets, before = [0], [], [], []
    for at, (accepts, edges) in enumerate(states):
        below[at] = accepts
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(below[at])
            below[at] += below[target]
        first.append(len(labels))
    ids = [entries[w] for w in words]
    arrays = [np.array([root]), np.array(first), np.array([s[0] for s in states]), np.array(labels), np.array(targets),
              np.array(before), np.cumsum([0, *map(len, ids)]), np.array([i for x in ids for i in x])]
    arrays = [a.astype("<i4") for a in arrays]
    head = np.array([len(a) for a in arrays], "<i4")
    return head.tobytes() + b"".join(a.tobytes() for a in arrays)


class Transducer:
    """Looks words up in a file image without unpacking it."""

    def __init__(self, image: bytes):
        with tempfile.TemporaryFile() as file:  # has no name, so nothing is left behind
            file.write(image)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers, at, parts = memoryview(self._map).cast("i"), 8, []
        for size in numbers[:8]:
            parts.append(numbers[at:at + size])
            at += size
        (self._root,), self._first, self._accepts, labels, self._targets, self._before, self._ends, self._ids = parts
        self._labels = bytes(labels.tolist())

    def get(self, word: bytes) -> list[int] | None:
        state, rank = self._root, 0
        first, labels = self._first, self._labels
        for byte in word:
            edge = labels.find(byte, first[state], first[state + 1])
            if edge < 0:
                return None
            rank, state = rank + self._before[edge], self._targets[edge]
        return self._ids[self._ends[rank]:self._ends[rank + 1]].tolist() if self._accepts[state] else None
