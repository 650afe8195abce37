"""A compressed full-text index over word sequences: FM-index on a wavelet matrix of bit vectors.

Documents are streamed against it to get their matching statistics: how many words from each
position on does an earlier document hold as well? A document is read backwards. Each word
narrows the interval of suffixes that begin with the match so far; where no earlier document
is left in it, the match gives up words at its end until one is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Bits:
    """A bit vector in 64-bit words, with the number of ones before each word."""

    words: np.ndarray
    before: np.ndarray
    zeros: int

    @classmethod
    def pack(cls, bits: np.ndarray) -> Bits:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        return cls(words, np.concatenate([[0], ones[:-1]]), len(bits) - int(ones[-1]))

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts a symbol before a position in one step per bit of the symbol."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.shifts = range(max(1, int(size - 1).bit_length()) - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            bits = (symbols >> shift) & 1 == 1
            self.levels.append(Bits.pack(bits))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.start = self._walk(np.arange(size), np.zeros(size, np.int64))

    def _walk(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, level in zip(self.shifts, self.levels, strict=True):
            ones = level.ones_before(at)
            at = np.where((symbols >> shift) & 1 == 1, level.zeros + ones, at - ones)
        return at

    def count_before(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._walk(symbols, at) - self.start[symbols]


def sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many symbols each shares with the one before it.

    Sorts by 1, 2, 4, ... symbols, each time from the ranks before; the same ranks then tell
    how far two neighbours agree. The last symbol of ``text`` must occur once.
    """
    n = len(text)
    ranks = [text.astype(np.int32)]
    while ranks[-1].max() < n - 1:
        reach = 1 << (len(ranks) - 1)
        ahead = np.append(ranks[-1][reach:], np.full(min(reach, n), -1, np.int32))
        _, rank = np.unique(ranks[-1].astype(np.int64) * (n + 1) + ahead + 1, return_inverse=True)
        ranks.append(rank.astype(np.int32))
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    shared = np.zeros(n, np.int64)
    for power in range(len(ranks) - 2, -1, -1):
        rank = ranks[power]
        shared[1:] += (rank[order[1:] + shared[1:]] == rank[order[:-1] + shared[1:]]).astype(np.int64) << power
    return order, shared


def range_minima(values: np.ndarray) -> np.ndarray:
    """Row ``k`` holds the minimum of the ``2 ** k`` values from each position on; 0 where fewer are left."""
    table = np.zeros((len(values).bit_length(), len(values) + 1), np.min_scalar_type(int(values.max())))
    table[0, :-1] = values
    for power in range(1, len(table)):
        half, count = 1 << (power - 1), len(values) - (1 << power) + 1
        np.minimum(table[power - 1, :count], table[power - 1, half:half + count], out=table[power, :count])
    return table


class SequenceIndex:
    """Index over sequences of 64-bit word hashes, each with an owner."""

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray) -> None:
        sizes = np.array([len(s) for s in sequences])
        self.words, inverse = np.unique(np.concatenate(sequences), return_inverse=True)
        self.owners, owner = np.unique(owners, return_inverse=True)
        # Each sequence ends in a symbol of its own, smaller than all words.
        self.ends = len(sequences)
        ends = np.cumsum(sizes + 1) - 1
        text = np.empty(ends[-1] + 1, np.int64)
        is_word = np.ones(len(text), bool)
        is_word[ends] = False
        text[ends], text[is_word] = np.arange(self.ends), inverse + self.ends
        order, shared = sort_suffixes(text)
        self.size = len(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.columns = WaveletMatrix(text[order - 1], self.ends + len(self.words))
        self.shared = range_minima(shared)
        self.first_owner = range_minima(np.repeat(owner, sizes + 1)[order])

    def _extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with the symbol and then with what the given interval begins with."""
        both = self.columns.count_before(np.tile(symbols, 2), np.concatenate([low, high]))
        return self.smaller[symbols] + both[:len(low)], self.smaller[symbols] + both[len(low):]

    def _holds_earlier(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether a suffix in the interval has an owner below the limit."""
        power = np.frexp(np.maximum(high - low, 1))[1] - 1
        first = np.minimum(self.first_owner[power, low], self.first_owner[power, np.maximum(high - (1 << power), 0)])
        return (low < high) & (first < limit)

    def _shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next larger interval, whose suffixes agree in fewer symbols, and that number."""
        length = np.maximum(self.shared[0, low], self.shared[0, high]).astype(np.int64)
        low, high = low.copy(), high.copy()
        for power in range(len(self.shared) - 1, -1, -1):
            reach = 1 << power
            low -= reach * (self.shared[power, np.maximum(low - reach + 1, 0)] >= np.maximum(length, 1))
            high += reach * (self.shared[power, high] >= np.maximum(length, 1))
        return np.where(length > 0, low, 0), np.where(length > 0, high, self.size), length

    def matches(self, sequences: list[np.ndarray], before: np.ndarray) -> list[np.ndarray]:
        """For every word of the sequences: how many words from there on the index holds in one
        sequence whose owner is smaller than ``before`` (one value for each sequence).

        All sequences are read together. A step takes one more word of a sequence or shortens its match.
        """
        sizes = np.array([len(s) for s in sequences])
        words = np.concatenate(sequences)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known, symbols = self.words[place] == words, place + self.ends
        found = np.zeros(len(words), np.int64)
        ends = np.cumsum(sizes)
        state = np.stack([ends - sizes, ends - 1, np.searchsorted(self.owners, before),
                          np.zeros_like(ends), np.full_like(ends, self.size), np.zeros_like(ends)])
        while (state := state[:, state[0] <= state[1]]).size:
            _, at, limit, low, high, length = state
            next_low, next_high = self._extend(symbols[at], low, high)
            longer = known[at] & self._holds_earlier(next_low, next_high, limit)
            low[longer], high[longer] = next_low[longer], next_high[longer]
            length[longer] += 1
            found[at[longer]] = length[longer]
            cut = ~longer & (length > 0)
            at[longer | (length == 0)] -= 1
            low[cut], high[cut], length[cut] = self._shorten(low[cut], high[cut])
        return np.split(found, ends[:-1])
