"""Byte-level tokens against the public tokenizer library, on texts made up for the test."""

import os
import random

import numpy as np
import pytest
import tiktoken

from docrecon.llm import byte_bpe
from docrecon.llm.rank_merge import Merger, RankQueue

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as file:
        return byte_bpe.read_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    draw = random.Random(5)
    letters = "abc the'sll  \n\t123é漢🙂 \0"
    return [None, "", " ", "\n \n", "it's  12\n\n x<|endoftext|>", "ab" * 40_000, "the " * 30_000 + "\n\n  end ",
            *("".join(draw.choices(letters, k=draw.randrange(1, 90))) for _ in range(400))]


def test_texts_get_the_ids_of_the_library_and_come_back(spark, library):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts + texts[-3:])], "doc_id long, text string, decoded string")
    for row in byte_bpe.decode(byte_bpe.encode(rows, RANKS), RANKS).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert byte_bpe.decode(byte_bpe.encode(rows.limit(0), RANKS), RANKS).count() == 0


def test_long_texts_are_cut_between_pieces(library):
    for text in odd_texts()[1:]:
        parts = list(byte_bpe.stretches(text, 7))
        assert "".join(parts) == text
        assert sum((library.encode_ordinary(p) for p in parts), []) == library.encode_ordinary(text)


def test_forgotten_pieces_get_the_same_ids(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 3)
    ids = byte_bpe.PieceIds(Merger(ranks), byte_bpe.SPLIT_PATTERN)
    for text in ["one two", "three four five six", "one seven", "two three", "one two"]:
        assert np.frombuffer(ids.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_lowest_rank_goes_first_even_if_it_appears_late():
    """A made-up vocabulary in which a merge opens one of a lower rank."""
    tokens = {bytes([b]): 10 + b for b in range(256)} | {b"ab": 5, b"abc": 1, b"abcd": 2, b"da": 6, b"bc": 7}
    draw = random.Random(1)
    for _ in range(300):
        data = bytes(draw.choices(b"abcd", k=draw.randrange(12)))
        parts = [data[i:i + 1] for i in range(len(data))]
        while best := min(((tokens[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in tokens),
                          default=None):
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        got = Merger(tokens).merge([b"x", data])[1] if data else b""
        assert np.frombuffer(got, "<u4").tolist() == [tokens[p] for p in parts]


def test_queue_gives_ranks_in_order():
    queue, draw, waiting = RankQueue(70_000), random.Random(2), {}
    for place in range(500):
        rank = draw.choice([0, 255, 256, draw.randrange(70_000)])
        queue.put(rank, [place])
        waiting.setdefault(rank, []).append(place)
    assert [queue.take() for _ in range(len(waiting))] == sorted(waiting.items())
    assert queue.take() is None
