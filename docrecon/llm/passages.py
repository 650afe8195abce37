"""Remove passages of 50 words or more that an earlier document has too.

Every window of 50 words is routed by the smallest hash among its eight-word sequences, so
equal windows from all documents meet in one shard, and consecutive windows mostly travel
together. Only keys that several texts have are followed up. Each shard builds an FM-index of
its passages and streams them against it: where 50 words or more match an earlier document,
they are a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.llm.fm_index import SequenceIndex
from docrecon.llm.storage import batch_long_texts, evaluated_once, saved
from docrecon.llm.words import Words, mix, ngram_hashes, split_words, text_chunks

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
SHARD_WORDS = 1_000_000
HOT_TEXTS = 2_000
PIECE = 256

_PASSAGE = "id long, begin long, salts int, shard_key long, words binary"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:]) if len(values) > reach else values[:0]
        reach *= 2
    extra = width - reach
    return np.minimum(values[:len(values) - extra], values[extra:]) if len(values) > extra else values[:0]


def window_keys(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window that lies in one text, its key, and a finer key for keys that are
    too common: two more smallest hashes join in, which splits windows that only overlap."""
    grams = ngram_hashes(words.hashes, ANCHOR_WORDS)
    width = window - ANCHOR_WORDS + 1
    key = smallest(grams, width)
    finer = mix(key + smallest(mix(grams + np.uint64(3)), width)) + smallest(mix(grams + np.uint64(5)), width)
    owner = words.owner
    starts = np.flatnonzero(owner[:len(key)] == owner[len(owner) - len(key):])
    return starts, key[starts], finer[starts]


def run_starts(starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where a run of consecutive windows with one key begins; long runs are cut in pieces."""
    new = np.ones(len(starts), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1) | (starts[1:] % PIECE == 0)
    return np.flatnonzero(new)


def text_keys(texts: DataFrame, window: int) -> DataFrame:
    """``id``, ``node``, ``n_words`` and the distinct window ``keys`` of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunk in text_chunks(batches):
            words = split_words(chunk)
            starts, keys, _ = window_keys(words, window)
            runs = run_starts(starts, keys)
            owner, keys = words.owner[starts[runs]], keys[runs]
            order = np.lexsort((keys, owner))
            owner, keys = owner[order], keys[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            bounds = np.searchsorted(owner[new], np.arange(len(chunk) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("node"), pa.array(np.diff(words.first)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[new].view(np.int64)))],
                ["id", "node", "n_words", "keys"])

    return texts.mapInArrow(measure, "id long, node binary, n_words long, keys array<long>")


def cut_passages(texts: DataFrame, window: int) -> DataFrame:
    """The runs of windows whose key is among the text's ``keys`` (with ``salts`` beside them)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunk in text_chunks(batches):
            words = split_words(chunk)
            starts, keys, finer = window_keys(words, window)
            owner = words.owner[starts].astype(np.uint64)
            lists = part.column("keys")
            wanted = np.asarray(lists.flatten()).view(np.uint64)
            salts = np.asarray(part.column("salts").flatten())
            of = np.repeat(np.arange(len(chunk), dtype=np.uint64), np.asarray(lists.value_lengths()))
            pairs = mix(wanted + mix(of))
            order = np.argsort(pairs)
            mine = mix(keys + mix(owner))
            at = order[np.minimum(np.searchsorted(pairs, mine, sorter=order), len(pairs) - 1)]
            hit = pairs[at] == mine
            starts, owner, salt = starts[hit], owner[hit].astype(np.int64), salts[at[hit]]
            keys = np.where(salt > 1, finer[hit], keys[hit])
            first = run_starts(starts, keys)
            last = np.append(first[1:], len(starts)) - 1
            ids = part.column("id").take(pa.array(owner[first]))
            content = [words.hashes[a:b + window].tobytes()
                       for a, b in zip(starts[first], starts[last], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(starts[first] - words.first[owner[first]]), pa.array(salt[first].astype(np.int32)),
                 pa.array(keys[first].view(np.int64)), pa.array(content, pa.binary())],
                ["id", "begin", "salts", "shard_key", "words"])

    return texts.mapInArrow(cut, _PASSAGE)


def spans(flags: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of every run of true flags."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True))


def search_shards(passages: DataFrame, shard: Column, window: int) -> DataFrame:
    """Rows like ``passages`` with ``found``: the parts whose windows an earlier document in the
    shard has (true), and the parts of passages with several salts that no such document has (false)."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        # Of equal passages only the first is indexed and streamed; in the others every window is a repeat.
        passage, contents = pd.factorize(rows.words)
        firsts = rows.id.groupby(passage).min().to_numpy()
        sequences = [np.frombuffer(w, np.uint64) for w in contents]
        lengths = SequenceIndex(sequences, firsts).matches(sequences, firsts)
        out = []
        for row, at in zip(rows.itertuples(), passage, strict=True):
            words = sequences[at]
            earlier = (lengths[at][:len(words) - window + 1] >= window) | (row.id > firsts[at])
            out += [(row.id, row.begin + a, row.salts, row.shard_key, words[a:b - 1 + window].tobytes(), True)
                    for a, b in spans(earlier)]
            if row.salts > 1:
                out += [(row.id, row.begin + a, row.salts, row.shard_key, words[a:b - 1 + window].tobytes(), False)
                        for a, b in spans(~earlier)]
        return pd.DataFrame(out, columns=[*rows.columns[:5], "found"])

    return (passages.withColumn("shard", shard).groupBy("shard")
            .applyInPandas(lambda rows: search(rows.drop(columns="shard")), f"{_PASSAGE}, found boolean"))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                   shard_words: int = SHARD_WORDS, hot_texts: int = HOT_TEXTS) -> DataFrame:
    """``id`` and ``spans`` (word ranges ``begin`` to ``end``) that earlier documents have as well.

    Keys are whole numbers; the smaller one is the earlier document.
    """
    texts = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.unhex(F.md5(F.col(text).cast("binary"))).alias("node"),
        F.col(text).alias("text"))
    keyed = saved(text_keys(texts.where("text IS NOT NULL"), window), "window_keys")

    # Of equal texts only the first goes on; in the others every window is a repeat.
    first = keyed.groupBy("node").agg(F.min("id").alias("first"))
    keyed_first = saved(keyed.select("id", "node", "n_words").join(first, "node")
                        .select("id", "n_words", (F.col("id") == F.col("first")).alias("is_first")).distinct(), "firsts")
    copies = (keyed_first.where(~F.col("is_first") & (F.col("n_words") >= window))
              .select("id", F.lit(0).cast("long").alias("begin"), F.col("n_words").alias("end")))
    entries = (keyed.join(keyed_first.where("is_first").select("id"), "id", "left_semi")
               .select("id", F.explode("keys").alias("window_key")))
    common = entries.groupBy("window_key").agg(F.count("*").alias("n")).where("n > 1")
    followed = (entries.join(common, "window_key").groupBy("id")
                .agg(F.collect_list(F.struct("window_key", F.ceil(F.col("n") / hot_texts).cast("int").alias("salts")))
                     .alias("keys"))
                .select("id", "keys.window_key", "keys.salts").toDF("id", "keys", "salts"))
    passages = saved(cut_passages(texts.select("id", "text").join(followed, "id"), window), "passages")

    # A key of very many texts is searched in parts first; what is left of them meets once more.
    total = passages.agg(F.sum(F.length("words")) / 8).first()[0] or 0
    shards = int(total // shard_words) + 1
    salt = F.pmod(F.xxhash64("id"), F.col("salts"))
    found = saved(search_shards(passages, F.pmod(F.xxhash64("shard_key", salt), F.lit(shards)), window), "found")
    again = search_shards(found.where(~F.col("found")).drop("found"),
                          F.pmod(F.xxhash64("shard_key"), F.lit(shards)), window)
    repeats = (found.where("found").union(again.where("found"))
               .select("id", "begin", (F.col("begin") + F.length("words") / 8).cast("long").alias("end")))
    return repeats.union(copies).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """The columns of ``docs``, then ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window of ``window`` words around it also starts in a document with a
    smaller key; the first document keeps its words. The rest is joined by one space. Null
    and empty texts have no words. Rows with a null key keep their words and take none from
    others. Rows that repeat a key and text are treated alike.
    """
    batch_long_texts(docs.sparkSession)
    found = repeated_spans(docs, key, text, window).withColumnRenamed("id", "span_id")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def strip(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, parts in columns:
            rows = []
            for whole, ranges in zip(texts, parts, strict=True):
                words = (whole or "").encode().split()
                gone = np.zeros(len(words), bool)
                for part in ranges if ranges is not None else ():
                    gone[part["begin"]:part["end"]] = True
                kept = [words[i] for i in np.flatnonzero(~gone)] if gone.any() else words
                rows.append((len(words), int(gone.sum()), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    whole = docs.select(F.struct("*").alias("row"))
    return (whole.join(found, F.col("row")[key] == F.col("span_id"), "left")
            .select("row", evaluated_once(strip)(F.col("row")[text], F.col("spans")).alias("stripped"))
            .select("row.*", "stripped.*"))
