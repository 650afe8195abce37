"""A word list with token ids as a minimal acyclic transducer in one memory-mapped file.

Words with a common ending share its states. Every arc carries the number of words that
sort before those behind it; the numbers along a word's path add up to the word's position
in the list, and that position leads to its ids.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Mapping

import numpy as np

_SECTIONS = ("first_arc", "final", "targets", "skips", "id_offsets", "ids", "labels")


def build_lexicon(entries: Mapping[bytes, bytes]) -> bytes:
    """The file for words and their ids (packed as little-endian 32-bit integers)."""
    states: dict[tuple, int] = {}
    path: list[tuple[list[bool], list]] = [([False], [])]
    previous = b""

    def close(depth: int) -> None:
        """Number the states below ``depth``; one that equals an earlier state becomes that state."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = states.setdefault((final[0], tuple(arcs)), len(states))
            path[-1][1].append((previous[len(path) - 1], state))

    words = sorted(entries)
    for word in words:
        shared = len(os.path.commonprefix([word, previous]))
        close(shared)
        previous = word
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
    close(0)
    states[("root", path[0][0][0], tuple(path[0][1]))] = len(states)

    held, first, labels, targets, skips, finals = [], [0], bytearray(), [], [], []
    for *_, final, arcs in states:
        before = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skips.append(before)
            before += held[target]
        held.append(before)
        first.append(len(labels))
        finals.append(int(final))
    ids = [entries[word] for word in words]
    parts = {"first_arc": first, "final": finals, "targets": targets, "skips": skips,
             "id_offsets": np.cumsum([0, *(len(i) // 4 for i in ids)])}
    blobs = [np.asarray(x, "<u4").tobytes() for x in parts.values()] + [b"".join(ids), bytes(labels)]
    return np.array([len(b) for b in blobs], "<u8").tobytes() + b"".join(blobs)


class Lexicon:
    """Reads the file through a memory map, which all workers of a machine share."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = np.frombuffer(self._map, "<u8", len(_SECTIONS)).tolist()
        ends = np.cumsum([8 * len(_SECTIONS), *sizes]).tolist()
        view = memoryview(self._map)
        at = {name: (ends[i], ends[i + 1]) for i, name in enumerate(_SECTIONS)}
        self._first, self._final, self._targets, self._skips, self._offsets = (
            view[slice(*at[name])].cast("I") for name in _SECTIONS[:5])
        self._ids, self._labels = at["ids"][0], at["labels"][0]
        self._root = len(self._final) - 1

    def get(self, word: bytes) -> bytes | None:
        """The packed ids of a word, or None if it is not in the list."""
        state, number, base = self._root, 0, self._labels
        for i in range(len(word)):
            arc = self._map.find(word[i:i + 1], base + self._first[state], base + self._first[state + 1]) - base
            if arc < 0:
                return None
            number += self._skips[arc]
            state = self._targets[arc]
        if not self._final[state]:
            return None
        return self._map[self._ids + 4 * self._offsets[number]:self._ids + 4 * self._offsets[number + 1]]
