"""Byte-pair merges in order of rank, in a time that grows with the bytes and hardly faster.

The places where two neighbouring tokens could merge wait in a queue with a bucket for every
rank. A bitmap in two levels says which buckets hold something, so the lowest rank is found by
two searches for a first set bit, however many places wait. The tokens form a linked list. A
merge gives its neighbours new pairs; places that wait for an old pair are skipped in their turn.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

WORD_BITS = 256
NO_PAIR = -1


class RankQueue:
    """Places by the rank they wait for."""

    def __init__(self, ranks: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * (ranks // WORD_BITS + 1)
        self._filled = 0

    def put(self, rank: int, places: list[int]) -> None:
        """Let ``places`` wait under ``rank``."""
        bucket = self._buckets.get(rank)
        if bucket is not None:
            bucket += places
            return
        self._buckets[rank] = places
        word = rank // WORD_BITS
        self._words[word] |= 1 << rank % WORD_BITS
        self._filled |= 1 << word

    def take(self) -> tuple[int, list[int]] | None:
        """The lowest rank with its places from left to right; None if nothing waits."""
        if not self._filled:
            return None
        word = (self._filled & -self._filled).bit_length() - 1
        bits = self._words[word]
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        self._words[word] = bits & (bits - 1)
        if not self._words[word]:
            self._filled &= self._filled - 1
        return rank, sorted(self._buckets.pop(rank))


class Merger:
    """Merges pieces by a vocabulary of byte strings and their ranks, which are the token ids.

    Every single byte must have a rank.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._size = max(ranks.values()) + 2
        self._gap = self._size - 1
        # Every way to put a token together from two others.
        self._pairs = {ranks[token[:cut]] * self._size + ranks[token[cut:]]: rank for token, rank in ranks.items()
                       for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self._byte_pairs = np.array([[self._pairs.get(int(a) * self._size + int(b), NO_PAIR) for b in self._byte_ids]
                                     for a in self._byte_ids])

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """The ids of each piece, packed as little-endian 32-bit integers.

        Of all neighbours in a piece that form a token together, those with the lowest rank merge
        first, from left to right, until none are left. The pieces lie in one list with gaps between them.
        """
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        gaps = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        ids = self._byte_ids[data]
        ids[gaps] = self._gap
        first = np.append(self._byte_pairs[data[:-1], data[1:]], NO_PAIR)
        first[gaps] = first[gaps[1:] - 1] = NO_PAIR
        ids = self._merge_all(ids.tolist(), first)
        kept = np.flatnonzero((ids >= 0) & (ids != self._gap))
        ends = (4 * np.searchsorted(kept, gaps)).tolist()
        packed = ids[kept].astype("<u4").tobytes()
        return [packed[begin:end] for begin, end in zip(ends, ends[1:])]

    def _merge_all(self, ids: list[int], first: np.ndarray) -> np.ndarray:
        """The list after all merges; places taken up by a token to their left hold -1."""
        queue, pairs, size = RankQueue(self._size), self._pairs, self._size
        places = np.argsort(first, kind="stable")
        places = places[np.searchsorted(first[places], 0):]
        for same in np.split(places, np.flatnonzero(np.diff(first[places])) + 1) if len(places) else []:
            queue.put(int(first[same[0]]), same.tolist())
        pair, after, before = first.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while found := queue.take():
            rank, waiting = found
            waiting = iter(waiting)
            for place in waiting:
                if pair[place] != rank:
                    continue
                left, taken = before[place], after[place]
                right = after[taken]
                ids[place], ids[taken], pair[taken] = rank, -1, NO_PAIR
                after[place], before[right] = right, place
                to_right = pair[place] = pairs.get(rank * size + ids[right], NO_PAIR)
                to_left = pair[left] = pairs.get(ids[left] * size + rank, NO_PAIR)
                if to_right >= 0:
                    queue.put(to_right, [place])
                if to_left >= 0:
                    queue.put(to_left, [left])
                if 0 <= to_right < rank or 0 <= to_left < rank:
                    # A lower rank goes first.
                    queue.put(rank, list(waiting))
        return np.array(ids)
