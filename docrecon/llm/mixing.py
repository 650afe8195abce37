"""Mix sources to target weights: highest-quotient apportionment of equal blocks of words.

Every source gets a whole number of blocks in proportion to its target, and every shard
of a source a whole number of that source's blocks. In a shard the documents lie in a
seeded random order, end to end; the mix takes full passes over the shard and then a run
of consecutive blocks that starts at a seeded block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docrecon.llm.storage import saved
from docrecon.llm.words import WORD

BLOCK_WORDS = 100
SHARD_WORDS = 1_000_000
SMALLEST_BLOCKS = 50


def apportion(votes: Sequence[float], seats: int) -> np.ndarray:
    """Seats by the Sainte-Lague rule: each goes to the highest ``votes / (2 * held + 1)``.

    A bisection over the quotient finds all but the last seats at once, so the work grows
    with the number of parties and not with the seats. Equal quotients go to the first.
    """
    votes = np.asarray(votes, float)
    if seats <= 0 or not (votes > 0).any():
        return np.zeros(len(votes), np.int64)
    low, high = 0.0, votes.max() * 2 + 1
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if np.floor(votes / middle + 0.5).sum() > seats:
            low = middle
        else:
            high = middle
    held = np.floor(votes / high + 0.5).astype(np.int64)
    heap = [(-v / (2 * h + 1), i) for i, (v, h) in enumerate(zip(votes, held, strict=True)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(held.sum())):
        i = heap[0][1]
        held[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * held[i] + 1), i))
    return held


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """``total`` shared by weight, where no share exceeds ``most`` times its size.

    What a full source leaves over is shared again by weight among the others.
    """
    limits, weights = np.asarray(sizes, float) * most, np.asarray(weights, float)
    out, free = np.zeros(len(limits)), np.ones(len(limits), bool)
    while free.any():
        share = (total - out[~free].sum()) * weights / weights[free].sum()
        over = free & (share > limits)
        if not over.any():
            out[free] = share[free]
            break
        out[over] = limits[over]
        free &= ~over
    return out


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 17, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """What the mix takes of each document.

    Columns: the key, ``source``, ``size`` (words), ``source_size``, ``target`` (words its
    source should give), ``passes`` (times the whole document is taken), ``spans`` (the parts
    taken once more, as word ranges ``begin`` to ``end``) and ``taken`` (words, repeats counted).

    Sources, in code point order with null last, have the ``weights`` in turn; together they
    give ``share`` times all words. No document gives more than ``most`` times its words
    (``most`` is a whole number). Texts without words give nothing. Repeated rows count each.
    Reruns with one seed agree. ``block_words`` is the most words of a block; blocks are smaller where
    the smallest target would get less than ``SMALLEST_BLOCKS`` of them.
    """
    spark = docs.sparkSession
    sized = saved(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size")), "mix_sizes")
    # One row per source: the list of sources is configuration-sized, not data-sized.
    found = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.words for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), most)
    # A source of few words needs small blocks to come near its target.
    block_words = max(1, min(block_words, int(min((t for t in wanted if t), default=0)) // SMALLEST_BLOCKS))
    blocks = apportion(wanted, round(float(wanted.sum()) / block_words))
    quotas = spark.createDataFrame(
        [(r.source, r.words, float(t), int(b)) for r, t, b in zip(found, wanted, blocks, strict=True)],
        "source string, source_size long, target double, blocks long")

    order = F.xxhash64("id", "size", F.lit(seed))
    placed = (sized.join(quotas, sized.source.eqNullSafe(quotas.source)).drop(quotas.source)
              .withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed + 1)),
                                          F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"),
                                                   F.first("blocks").alias("blocks"))

    def share_out(groups: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
        rows = groups.sort_values("shard")
        return rows.assign(quota=apportion(rows.shard_size, int(rows.blocks.iloc[0])))[
            ["source", "shard", "shard_size", "quota"]]

    shares = shards.groupBy("source").applyInPandas(
        share_out, "source string, shard long, shard_size long, quota long")

    before = Window.partitionBy("source", "shard").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    laid = (placed.withColumn("order", order)
            .withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0))))
    right = shares.select(F.col("source").alias("s"), F.col("shard").alias("h"), "shard_size", "quota")
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * int(most))
    full = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    first = F.pmod(F.xxhash64("shard", F.lit(seed + 2)), F.ceil(F.col("shard_size") / block_words)) * block_words

    def span(shift: Column | int) -> Column:
        """Part of the document inside the run of blocks; the run may wrap around the shard's end."""
        begin = F.greatest(F.lit(0), F.col("run") + shift - F.col("at"))
        end = F.least(F.col("size"), F.col("run") + F.col("rest") + shift - F.col("at"))
        return F.struct(begin.cast("long").alias("begin"), end.cast("long").alias("end"))

    return (laid.join(right, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")))
            .withColumn("passes", full.cast("int"))
            .withColumn("rest", words - F.col("passes") * F.col("shard_size"))
            .withColumn("run", F.when(F.col("shard_size") > 0, first).otherwise(0))
            .withColumn("spans", F.filter(F.array(span(0), span(-F.col("shard_size"))),
                                          lambda s: s["end"] > s["begin"]))
            .withColumn("taken", F.col("passes") * F.col("size") + F.aggregate(
                "spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"]))
            .select(F.col("id").alias(key), "source", "size", "source_size", "target", "passes", "spans",
                    F.col("taken").cast("long").alias("taken")))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", chars: str = "n_chars", **settings) -> DataFrame:
    """The mixed documents: one row for each time a document is taken, whole or in part.

    Takes the settings of ``plan_mix``. A part is the words of its range joined by one space,
    and ``chars`` is its length. Rows that repeat a key and text are planned once.
    """
    item = F.struct(F.col(key), F.md5(F.col(text).cast("binary")))
    rows = docs.select(item.alias("item"), F.struct("*").alias("row"))
    plan = plan_mix(docs.select(item.alias("item"), text, settings.get("source", "source")), "item", text, **settings)
    whole = F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))
    parts = plan.where("taken > 0").dropDuplicates(["item"]).select(
        "item", "size", F.explode(F.concat(F.array_repeat(whole, F.col("passes")), F.col("spans"))).alias("part"))
    words = F.regexp_extract_all(F.col("row")[text], F.lit(WORD), F.lit(0))
    cut = F.array_join(F.slice(words, F.col("part.begin").cast("int") + 1,
                               (F.col("part.end") - F.col("part.begin")).cast("int")), " ")
    is_whole = F.col("part.end") - F.col("part.begin") == F.col("size")
    return (rows.join(parts, "item")
            .select("row", F.when(is_whole, F.col("row")[text]).otherwise(cut).alias("piece"))
            .select(*(F.col("piece").alias(c) if c == text else F.length("piece").cast("long").alias(c) if c == chars
                      else F.col("row")[c].alias(c) for c in docs.columns)))
