"""Encode whole texts to token ids and decode them again, with a public BPE vocabulary.

The vocabulary drops white space, so a text's ids are those of its words in turn. Frequent
words are looked up in a lexicon compiled once per run; the vocabulary's own merges encode
all other words, and each worker remembers the words it met lately.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docrecon.llm.lexicon import Lexicon, build_lexicon
from docrecon.llm.storage import batch_long_texts, evaluated_once, local_copy, share_file
from docrecon.llm.words import chunk_bounds, text_chunks

FREQUENT_SHARE = 2e-5
LEXICON_WORDS = 50_000
COUNTED_WORDS = 2_000_000
CACHED_WORDS = 300_000
MERGED_TOGETHER = 2_000
ENCODED_BYTES = 1 << 20
MARK = "\0"


def frequent_words(docs: DataFrame, text: str = "text", share: float = FREQUENT_SHARE,
                   most: int = LEXICON_WORDS) -> list[bytes]:
    """Words that make up at least ``share`` of all words, and at most ``most`` words.

    Tasks count stretches of their texts and report what reaches the share in a stretch. A
    word that reaches it overall does so in some stretch, so none is missed and rare words
    are never shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0

        def report() -> pa.RecordBatch:
            found = [(w, n) for w, n in counts.items() if n >= max(2, share * total)]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()),
                                               pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for _, texts in text_chunks(batches):
            words = b"\n".join(texts).split()
            counts.update(words)
            total += len(words)
            if total >= COUNTED_WORDS:
                yield report()
                counts, total = Counter(), 0
        yield report()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [bytes(r.word) for r in top.collect()]


@lru_cache(maxsize=4)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _merge(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Packed ids of each word by the vocabulary's merges.

    Many words go through the tokenizer as one text, with a mark between them that stands alone;
    a word that holds the mark itself goes alone.
    """
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    plain = [w.decode() for w in words if MARK.encode() not in w] if len(mark) == 1 else []
    out = {}
    for start in range(0, len(plain), MERGED_TOGETHER):
        part = plain[start:start + MERGED_TOGETHER]
        text = f" {MARK} ".join(part)
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts, packed = (4 * np.flatnonzero(ids == mark[0])).tolist(), ids.tobytes()
        for word, begin, end in zip(part, [0, *(c + 4 for c in cuts)], [*cuts, len(packed)], strict=True):
            out[word.encode()] = packed[begin:end]
    for word in words:
        if word not in out:
            ids = tokenizer.encode(word.decode(), add_special_tokens=False).ids
            out[word] = np.array(ids, "<u4").tobytes()
    return [out[word] for word in words]


class WordIds:
    """Packed ids of words: from the lexicon, or else by the vocabulary's merges.

    Words met lately are remembered. When they are too many, those not met again since the
    last time are forgotten, so frequent words stay and memory is bounded.
    """

    def __init__(self, lexicon: Lexicon, tokenizer: Tokenizer) -> None:
        self._lexicon, self._tokenizer = lexicon, tokenizer
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def get(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of these distinct words."""
        if len(self._recent) > CACHED_WORDS:
            self._recent, self._older = {}, self._recent
        recent, unseen = self._recent, []
        for word in [w for w in words if w not in recent]:
            ids = self._older.get(word)
            if ids is None:
                ids = self._lexicon.get(word)
            if ids is None:
                unseen.append(word)
            else:
                recent[word] = ids
        recent.update(zip(unseen, _merge(self._tokenizer, unseen), strict=True))
        return [recent[w] for w in words]


@lru_cache(maxsize=1)
def _word_ids(lexicon_file: str, definition: str) -> WordIds:
    """One for all tasks that a Python worker runs with the same lexicon."""
    return WordIds(Lexicon(local_copy(lexicon_file)), _tokenizer(definition))


def _encode_texts(texts: pa.Array, word_ids: WordIds) -> pa.Array:
    """The packed ids of each text; every distinct word is looked up once."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    distinct = words.flatten().dictionary_encode()
    ids = pa.array(word_ids.get(distinct.dictionary.cast(pa.binary()).to_pylist()), pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(distinct.indices)), b"")


def _join_tokens(packed: pa.Array, tokens: pa.Array) -> pa.Array:
    """The tokens of each list of packed ids with one space between them."""
    ids = np.frombuffer(b"".join(packed.fill_null(b"").to_pylist()), "<u4")
    ends = np.cumsum(pc.binary_length(packed).fill_null(0).to_numpy(zero_copy_only=False)) // 4
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(pa.array(ids))), " ")


def read_vocabulary(path: str) -> str:
    """The tokenizer definition, a small file that travels with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def compile_lexicon(spark: SparkSession, words: list[bytes], definition: str) -> str:
    """Share the lexicon of ``words`` with all executors; returns its file name there."""
    ids = _merge(_tokenizer(definition), words)
    return share_file(spark, "lexicon", build_lexicon(dict(zip(words, ids, strict=True))))


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Adds ``ids`` to ``docs``: the token ids of every whole text, packed as little-endian 32-bit
    integers (a column of that name is replaced).

    ``vocabulary`` is the path of a tokenizer definition that drops white space and keeps no
    state between words. Null and empty texts get no ids; the names of special tokens in a
    text become those tokens. Repeated rows are encoded each.
    """
    batch_long_texts(docs.sparkSession)
    definition = read_vocabulary(vocabulary)
    lexicon_file = compile_lexicon(docs.sparkSession, frequent_words(docs, text), definition)

    @F.arrow_udf("binary")
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_ids = _word_ids(lexicon_file, definition)
        for texts in column:
            yield pa.chunked_array([_encode_texts(texts.slice(begin, end - begin), word_ids)
                                    for begin, end in chunk_bounds(texts, ENCODED_BYTES)],
                                   pa.binary()).combine_chunks()

    return docs.withColumn("ids", evaluated_once(run)(F.col(text)))


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``: the tokens of ``ids`` with one space between them, word ends marked as
    the vocabulary writes them. No ids (or null) give an empty text."""
    definition = read_vocabulary(vocabulary)

    @F.arrow_udf("string")
    def texts(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition)
        tokens = pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size(with_added_tokens=True))),
                          pa.string())
        for packed in column:
            yield pa.chunked_array([_join_tokens(packed.slice(begin, end - begin), tokens)
                                    for begin, end in chunk_bounds(packed, ENCODED_BYTES)],
                                   pa.string()).combine_chunks()

    return encoded.withColumn("decoded", evaluated_once(texts)(F.col(ids)))
