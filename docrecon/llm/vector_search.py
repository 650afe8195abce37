"""Nearest vectors by inner product, searched along several shifted Hilbert curves.

Each curve orders all vectors by a random projection to a few dimensions. The order is cut
into segments of equal numbers of vectors, and a query meets the vectors of its own and the
two neighbouring segments. What the curves find is merged and ranked by exact scores.

A window is a share of all vectors, so recall does not fall as tables grow; in return the
comparisons grow with the number of queries times the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docrecon.llm.storage import saved
from docrecon.llm.vectors import by_length, usable_vectors
from docrecon.llm.words import mix

CURVES = 20
SEGMENTS = 32
DIMENSIONS = 6
BITS = 5
BLOCK_ROWS = 4096
TIE_BITS = 20
LENGTH_BITS = 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of every row of ``cells``, whole numbers below ``2 ** bits``.

    From the highest bit down, each cell is turned into the frame of the cube it lies in; the
    turned bits, read across the dimensions, are the Gray code of the position.
    """
    x = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    gray = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for column in x:
            gray = gray << 1 | (column >> bit) & 1
    shift = 1
    while shift < bits * len(x):
        gray ^= gray >> shift
        shift *= 2
    return gray


def curve_keys(x: np.ndarray, ids: np.ndarray, spread: float, curves: int, seed: int = 3) -> np.ndarray:
    """Key of every vector on each curve. Vectors in one cell are told apart by a hash of their id,
    so that no cell can fill more than its share of segments. The hash is another one on every
    curve, so a query in a crowded cell meets other parts of it each time."""
    draw = np.random.default_rng(seed)
    size = min(DIMENSIONS, x.shape[1])
    hashes = mix(ids.astype(np.int64).view(np.uint64) + np.uint64(1))
    out = np.empty((len(x), curves), np.int64)
    # Vectors of one length follow each other on a curve.
    length = x.shape[1] % 2**LENGTH_BITS << BITS * DIMENSIONS + TIE_BITS
    for i in range(curves):
        axes = np.linalg.qr(draw.normal(size=(x.shape[1], size)))[0]
        at = x @ axes / spread + draw.uniform(-0.5, 0.5, size)
        cells = np.clip((at + 3.5) / 7 * 2**BITS, 0, 2**BITS - 1).astype(np.int64)
        ties = (mix(hashes + np.uint64(i)) >> np.uint64(64 - TIE_BITS)).astype(np.int64)
        out[:, i] = hilbert_keys(cells, BITS) << TIE_BITS | ties | length
    return out


def on_sphere(x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as places for candidates and for queries, all at ``radius`` from the origin.

    A candidate gets one more coordinate that makes up for its length, a query is stretched and gets
    a zero there. So the candidate with the largest inner product is the nearest place, however much
    the vectors' lengths differ.
    """
    square = (x * x).sum(1)
    rest = np.sqrt(np.maximum(radius**2 - square, 0))
    return np.column_stack([x, rest]), np.column_stack([x * (radius / np.sqrt(square))[:, None], np.zeros(len(x))])


def best_columns(score: np.ndarray, most: int) -> np.ndarray:
    """The columns of the ``most`` highest scores in every row; of equal scores the first columns."""
    best = np.argpartition(-score, most - 1, axis=1)[:, :most]
    cut = np.take_along_axis(score, best, 1).min(axis=1)
    for row in np.flatnonzero((score >= cut[:, None]).sum(axis=1) > most):
        above = np.flatnonzero(score[row] > cut[row])
        best[row] = np.append(above, np.flatnonzero(score[row] == cut[row])[:most - len(above)])
    return best


def search(rows: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
           curves: int = CURVES, segments: int = SEGMENTS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the key and ``score`` of the ``k`` nearest vectors found for
    each row where ``is_query`` holds.

    A query does not find itself; with fewer others it gets them all. Equal scores rank by
    key. Vectors that cannot be compared (null, zero, null or non-finite components, null key) take
    no part, and a query meets vectors of its own length only. Keys are whole numbers; rows that repeat one count once.
    """
    usable = usable_vectors(rows, key, vector).withColumn("id", F.col("id").cast("long")).dropDuplicates(["id"])
    # Equal vectors are searched once; of each such group the k + 1 smallest keys can appear in a result.
    by_vector = Window.partitionBy("vector").orderBy("id")
    groups = saved(usable.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
                   .groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids")),
                   "vectors")
    asked = usable.join(rows.where(is_query).select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")
    queries = saved(asked.join(groups.select("vector", "node"), "vector").select(F.col("id").alias("query_id"), "node"),
                    "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = groups.agg(F.count("*").alias("n"), F.max(square).alias("square")).first()
    radius = float(size.square or 1) ** 0.5
    wanted = queries.select("node").distinct()
    points = groups.select("node", "vector").join(wanted.withColumn("asked", F.lit(True)), "node", "left")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors in by_length(batch, BLOCK_ROWS):
                bounds, nodes = pa.array(np.arange(len(part) + 1, dtype=np.int32) * curves), np.asarray(part.column("node"))
                keys, query_keys = (curve_keys(x, nodes, radius / x.shape[1]**0.5, curves) for x in on_sphere(vectors, radius))
                # On every other curve a query starts from its own vector, amid those that are almost equal to it.
                query_keys[:, ::2] = keys[:, ::2]
                lists = [pa.ListArray.from_arrays(bounds, pa.array(k.ravel())) for k in (keys, query_keys)]
                yield pa.RecordBatch.from_arrays([*part.columns, *lists], [*part.schema.names, "keys", "query_keys"])

    placed = saved(points.mapInArrow(place, "node long, vector array<double>, asked boolean, keys array<long>, "
                                            "query_keys array<long>"), "curves")
    # Small tables have fewer segments, so that a segment alone can answer a query.
    segments = max(1, min(segments, size.n // (k + 1)))
    shares = [i / segments for i in range(1, segments)] or [1.0]
    # One row of boundaries for each curve.
    cuts = placed.agg(*(F.percentile_approx(F.col("keys")[i], shares, 10_000) for i in range(curves))).first()
    cuts = [list(c) if c else [] for c in cuts]

    def on_curve(rows: DataFrame, keys: str) -> DataFrame:
        segment = F.transform(F.lit(cuts) if size.n else F.array().cast("array<array<long>>"),
                              lambda c, i: F.size(F.filter(c, lambda bound: bound < F.col(keys)[i])))
        return rows.select("node", "vector", F.posexplode(segment).alias("curve", "segment"))

    # A segment of many vectors is searched in blocks, so a group never holds more than about two.
    blocks = int(size.n // (segments * BLOCK_ROWS)) + 1
    held = on_curve(placed, "keys").select("curve", "segment", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"),
                           "node", "vector", F.lit(False).alias("asks"))
    asking = (on_curve(placed.where("asked"), "query_keys")
              .select("curve", F.explode(F.sequence(F.col("segment") - 1, F.col("segment") + 1)).alias("segment"),
                      F.lit(list(range(blocks))).alias("blocks"), "node", "vector")
              .select("curve", "segment", F.explode("blocks").alias("block"), "node", "vector", F.lit(True)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group.vector.map(len)
        return pd.concat([compare_equal(part) for _, part in group.groupby(lengths)])

    def compare_equal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        asks = group.asks.to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query": [], "node": [], "score": []})
        points, nodes = np.stack(group.vector.to_numpy()), group.node.to_numpy()
        others, names = points[~asks], nodes[~asks]
        most, out = min(k + 1, len(others)), []
        for start in range(0, int(asks.sum()), 512):
            score = points[asks][start:start + 512] @ others.T
            best = best_columns(score, most)
            out.append(pd.DataFrame({"query": np.repeat(nodes[asks][start:start + 512], most),
                                     "node": names[best.ravel()],
                                     "score": np.take_along_axis(score, best, 1).ravel()}))
        return pd.concat(out)

    found = (held.union(asking).groupBy("curve", "segment", "block")
             .applyInPandas(compare, "query long, node long, score double")
             .groupBy("query", "node").agg(F.max("score").alias("score")))
    near = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    best = found.withColumn("n", F.row_number().over(near)).where(F.col("n") <= k + 1).drop("n")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.join(groups.select("node", F.explode("ids").alias("id")), "node").drop("node")
            .join(queries.withColumnRenamed("node", "query"), "query").where("id <> query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
