"""Encode whole texts to the ids of a byte-level BPE vocabulary, and decode them again.

A text is split by the vocabulary's pattern, and every piece is merged by itself. Workers
remember the pieces they met lately; new ones are merged together through a queue of ranks,
which also serves pieces of any length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrecon.llm.rank_merge import Merger
from docrecon.llm.storage import batch_long_texts, evaluated_once
from docrecon.llm.words import chunk_bounds

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 200_000
ENCODED_BYTES = 1 << 20

_WORD_END = regex.compile(r"(?<=\S)\s")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Byte strings and their ranks from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def stretches(text: str, size: int = ENCODED_BYTES) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut where no piece of it can be cut.

    A piece never goes on from a visible character to white space, and none looks back.
    """
    begin = 0
    while len(text) - begin > size and (cut := _WORD_END.search(text, begin + size)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


class PieceIds:
    """Packed ids of texts. Pieces met lately are remembered; when they are too many, those not
    met again since the last time are forgotten, so memory is bounded."""

    def __init__(self, merger: Merger, pattern: str) -> None:
        self._merger, self._split = merger, regex.compile(pattern).findall
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self._recent) > CACHED_PIECES:
            self._recent, self._older = {}, self._recent
        recent, older = self._recent, self._older
        split = [self._split(text) for text in texts]
        unseen = set().union(*split) - recent.keys()
        again = unseen & older.keys()
        recent.update((piece, older[piece]) for piece in again)
        unseen = list(unseen - again)
        recent.update(zip(unseen, self._merger.merge([p.encode() for p in unseen]), strict=True))
        return [b"".join(map(recent.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=2)
def _piece_ids(ranks: bytes, pattern: str) -> PieceIds:
    """One for all tasks that a Python worker runs with the same vocabulary."""
    return PieceIds(Merger(read_ranks(ranks)), pattern)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", pattern: str = SPLIT_PATTERN,
           ids: str = "ids") -> DataFrame:
    """Adds a column ``ids`` to ``docs`` (or replaces it): the token ids of every whole text, packed
    as little-endian 32-bit integers.

    ``vocabulary`` is the path of a file of ranks, one byte string in base64 and its rank on every
    line; it must hold all single bytes. There are no special tokens: their names in a text are
    text. Null and empty texts get no ids. Repeated rows are encoded each.
    """
    batch_long_texts(docs.sparkSession)
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("binary")
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_ids = _piece_ids(ranks, pattern)
        for texts in column:
            out = []
            for begin, end in chunk_bounds(texts, ENCODED_BYTES):
                chunk = texts.slice(begin, end - begin).fill_null("").to_pylist()
                if len(chunk) > 1:
                    out += piece_ids.encode(chunk)
                else:
                    out.append(b"".join(piece_ids.encode([part])[0] for part in stretches(chunk[0])))
            yield pa.array(out, pa.binary())

    return docs.withColumn(ids, evaluated_once(run)(F.col(text)))


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds a column ``decoded`` (or replaces it): the bytes that the token ids stand for.

    They are UTF-8 text for the ids of a whole text. No ids (or null) give no bytes.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("binary")
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_rank = {rank: token for token, rank in read_ranks(ranks).items()}
        tokens = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.binary())
        for packed in column:
            packed = packed.fill_null(b"")
            parts = []
            for begin, end in chunk_bounds(packed, ENCODED_BYTES):
                part = packed.slice(begin, end - begin)
                every = pa.array(np.frombuffer(b"".join(part.to_pylist()), "<u4"))
                ends = np.cumsum([0, *(pc.binary_length(part).to_numpy(zero_copy_only=False) // 4)])
                parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(every)), b""))
            yield pa.chunked_array(parts, pa.binary()).combine_chunks()

    return encoded.withColumn(decoded, evaluated_once(run)(F.col(ids)))
