"""Words of whole texts as 64-bit hashes, computed for many documents at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Texts are handled as UTF-8 bytes in numpy, so a task spends a
few operations per byte and never builds a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 18

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = [_powers(_BASE, 2), _powers(_BASE_INVERSE, 2)]


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[bytes]) -> Words:
    """Words of the texts, each hashed by its bytes (the hash is the same in every process)."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    if len(_POWERS[0]) < len(data):
        _POWERS[:] = [_powers(_BASE, 2 * len(data)), _powers(_BASE_INVERSE, 2 * len(data))]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _POWERS[0][: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _POWERS[1][starts])
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_starts))


def chunk_bounds(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """First row and row after the last of consecutive stretches that hold about ``size`` bytes each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(lengths, dtype=np.int64), 0
    while begin < len(texts):
        before = total[begin - 1] if begin else 0
        end = min(int(np.searchsorted(total, before + size)) + 1, len(texts))
        yield begin, end
        begin = end


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts hold about ``size`` bytes together; null texts are empty.

    Only one slice is unpacked at a time, so a task's memory does not follow the batch size.
    """
    for batch in batches:
        for begin, end in chunk_bounds(batch.column(column), size):
            part = batch.slice(begin, end - begin)
            yield part, [t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()]


def series_chunks(texts: pd.Series, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The same for a column of texts."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text.encode() if text else b"")
        held += len(chunk[-1])
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each position; shorter by ``n - 1``."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:len(out) + i]
    return mix(out)
