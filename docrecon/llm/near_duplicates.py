"""Classes of near-duplicate documents: banded DartMinHash sketches, checked links, components.

Equal texts count once from the start, whatever their number. In a bucket of texts that
share a band, every text is checked against the bucket's smallest and largest text, which
ties a group of copies together with a number of pairs in proportion to its size. Buckets
that still hold several classes afterwards are compared whole, in blocks of bounded size
that report one link per pair of classes, so that no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.llm import dart_minhash as dart
from docrecon.llm.components import components
from docrecon.llm.storage import batch_long_texts, saved
from docrecon.llm.words import WORD, text_chunks

SIMILARITY = 0.8
BANDS = 20
ROWS = 5
BLOCK = 512
STRIP = 4096


def text_key(text: Column) -> Column:
    """16 bytes that stand for the text; null for one without words."""
    return F.when(text.rlike(WORD), F.unhex(F.md5(text.cast("binary"))))


def bucket_members(texts: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``bucket`` and ``node`` for every distinct text (columns ``node``, ``text``) and band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunk in text_chunks(batches):
            elements = dart.weighted(*dart.shingles(chunk))
            keys = dart.band_keys(dart.sketches(*elements, len(chunk), bands * rows), bands)
            nodes = part.column("node").take(pa.array(np.repeat(np.arange(len(chunk)), bands)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), nodes], ["bucket", "node"])

    return texts.where("node IS NOT NULL").mapInArrow(sign, "bucket long, node binary").distinct()


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``node`` and the hashes of its shingles, repeats numbered."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunk in text_chunks(batches):
            hashes, owner = dart.occurrences(*dart.shingles(chunk))
            bounds = np.searchsorted(owner, np.arange(len(chunk) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("node"), sets], ["node", "grams"])

    return texts.mapInArrow(measure, "node binary, grams array<long>")


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingles have at least this weighted Jaccard similarity."""
    left, right = sets.toDF("a", "grams_a"), sets.toDF("b", "grams_b")
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    either = F.size("grams_a") + F.size("grams_b") - both
    return pairs.join(left, "a").join(right, "b").where(both >= similarity * either).select("a", "b")


def compare_block(nodes: np.ndarray, roots: np.ndarray, grams: list[np.ndarray],
                  similarity: float) -> list[tuple[bytes, bytes]]:
    """One similar pair for every two classes of the block that have one."""
    size = np.array([len(g) for g in grams])
    _, inverse, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    # Only shingles of two texts or more can be shared; they are numbered anew and counted in strips.
    number = np.cumsum(times > 1) - 1
    row = np.repeat(np.arange(len(size)), size)[times[inverse] > 1]
    column = number[inverse[times[inverse] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(size), len(size)), np.float32)
    for start in range(0, int(number[-1]) + 1, STRIP):
        part = slice(*np.searchsorted(column, [start, start + STRIP]))
        held = np.zeros((len(size), STRIP), np.float32)
        held[row[part], column[part] - start] = 1
        both += held @ held.T
    a, b = np.nonzero(np.triu(both >= similarity * (size[:, None] + size[None, :] - both), 1))
    found = {(roots[i], roots[j]): (nodes[i], nodes[j]) for i, j in zip(a, b, strict=True) if roots[i] != roots[j]}
    return list(found.values())


def links_between_classes(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs (``a``, ``b``) of different classes in one bucket of ``placed``.

    In buckets of up to three texts all pairs have been checked. Larger ones with several
    classes are cut into blocks, and every two blocks of a bucket meet in one comparison.
    """
    still_open = (placed.groupBy("bucket").agg(F.count("*").alias("texts"), F.min("root").alias("x"),
                                               F.max("root").alias("y"))
                  .where("texts > 3 AND x <> y").select("bucket", F.ceil(F.col("texts") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    parts = saved(placed.join(still_open, "bucket")
                  .select("bucket", "node", "root", block.alias("block"),
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                  .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
                          "node", "root"), "meetings")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, meeting in rows.groupby("meeting"):
            if meeting.root.nunique() > 1:
                out += compare_block(meeting.node.to_numpy(), meeting.root.to_numpy(), list(meeting.grams), similarity)
        return pd.DataFrame(out, columns=["a", "b"])

    tasks = parts.count() // (2 * BLOCK) + 1
    return (parts.join(sets, "node").groupBy(F.pmod("meeting", F.lit(tasks)))
            .applyInPandas(compare, "a binary, b binary").distinct())


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs``: the key, ``class_id`` (smallest key of its class), ``node``
    (stands for the text) and ``kept`` (it is the first of its class).

    Texts are linked if their five-word shingles, repeats counted, have a Jaccard similarity
    of ``similarity`` or more; classes are the connected groups. Texts without words are
    classes of their own. Keys that are null come after all others. Rows that repeat another
    row's key and text are kept or not like it. Other columns are not read.
    """
    batch_long_texts(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), text_key(F.col(text)).alias("node"))
    owners = saved(texts.select("id", "node"), "text_keys")
    members = saved(bucket_members(texts.select("node", "text"), bands, rows), "buckets")

    ends = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = saved(members.join(ends, "bucket"), "shared_buckets")
    pairs = (shared.select(F.col("low").alias("a"), F.col("node").alias("b"))
             .union(shared.select(F.col("node").alias("a"), F.col("high").alias("b")))
             .where("a <> b").distinct())
    wanted = shared.select("node").distinct()
    sets = saved(shingle_sets(texts.select("node", "text").join(wanted, "node", "left_semi")
                              .dropDuplicates(["node"])), "shingles")
    tested = saved(pairs, "pairs")
    links = saved(similar(tested, sets, similarity), "links")
    classes = components(links)

    placed = saved(shared.join(classes, "node", "left")
                   .select("bucket", "node", F.coalesce("root", "node").alias("root")), "placed")
    more = saved(links_between_classes(placed, sets, similarity), "links")
    if not more.isEmpty():
        classes = components(links.union(more))

    roots = saved(owners.join(classes, "node", "left")
                  .select("id", "node", F.coalesce("root", "node").alias("root")), "roots")
    this = F.struct(F.col("id").isNull().alias("unknown"), "id", "node")
    first = roots.where("root IS NOT NULL").groupBy("root").agg(F.min(this).alias("first"))
    return (roots.join(first, "root", "left")
            .select(F.col("id").alias(key), F.coalesce("first.id", "id").alias("class_id"), "node",
                    F.coalesce(F.col("first") == this, F.lit(True)).alias("kept")))
