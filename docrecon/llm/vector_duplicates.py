"""Near-equal vectors: cross-polytope hashing after fast Hadamard rotations, then exact cosines.

A rotation flips signs at random and applies the Hadamard transform, three times. A hash is
the axis, with its sign, that lies nearest to the rotated vector; a bucket joins three of
them. Every vector also visits the buckets of its second-nearest axes, so that fewer tables
find the same links. Equal vectors go through all this as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.llm.components import components
from docrecon.llm.storage import saved
from docrecon.llm.vectors import by_length, usable_vectors
from docrecon.llm.words import mix

COSINE = 0.95
TABLES = 12
AXES = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row; the length is a power of two."""
    rows, n = x.shape
    step = 1
    while step < n:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, n)


def nearest_axes(x: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the nearest and second-nearest signed axis after one random rotation."""
    for _ in range(3):
        x = hadamard(x * draw.choice([-1.0, 1.0], x.shape[1]))
    two = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
    size = np.take_along_axis(x, two, 1)
    first = (np.abs(size[:, 1]) > np.abs(size[:, 0])).astype(int)
    signed = 2 * two + (size > 0)
    rows = np.arange(len(x))
    return signed[rows, first], signed[rows, 1 - first]


def buckets(x: np.ndarray, tables: int, axes: int, seed: int = 11) -> np.ndarray:
    """For every row and table: the home bucket, then one probe for each hash moved to its second axis."""
    padded = np.zeros((len(x), max(2, 1 << (x.shape[1] - 1).bit_length())))
    padded[:, :x.shape[1]] = x
    draw = np.random.default_rng(seed)
    out = np.zeros((len(x), tables, 1 + axes), np.uint64)
    for table in range(tables):
        near = [nearest_axes(padded, draw) for _ in range(axes)]
        for probe in range(1 + axes):
            key = np.full(len(x), table + tables * x.shape[1], np.uint64)
            for i, (best, second) in enumerate(near):
                key = mix(key + (second if probe == i + 1 else best).astype(np.uint64) + np.uint64(1))
            out[:, table, probe] = key
    return out


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
                 tables: int = TABLES, axes: int = AXES) -> DataFrame:
    """One row per row of ``rows``: key, ``n_links`` (other vectors with at least this cosine),
    ``component_id`` (smallest key reached by links) and ``kept`` (it is that key).

    Vectors that cannot be compared (null, zero, null or non-finite components, null key) have no
    links, and vectors of different lengths have none between them. Rows that repeat a key count as vectors each. Other columns are not read.
    """
    usable = usable_vectors(rows, key, vector)
    length = F.sqrt(_dot("vector", "vector"))
    distinct = saved(usable.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
                     .withColumn("vector", F.transform("vector", lambda x: x / length)), "vectors")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors in by_length(batch):
                keys = buckets(vectors, tables, axes)
                each = keys.shape[1] * keys.shape[2]
                nodes = part.column("node").take(pa.array(np.repeat(np.arange(len(keys)), each)))
                home = np.tile(np.arange(keys.shape[2]) == 0, len(keys) * keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), nodes, pa.array(home)],
                                                 ["bucket", "node", "home"])

    kind = rows.schema[key].dataType.simpleString()
    placed = saved(distinct.select("node", "vector").mapInArrow(place, f"bucket long, node {kind}, home boolean"),
                   "buckets")
    pairs = (placed.where("home").select("bucket", F.col("node").alias("x"))
             .join(placed.select("bucket", F.col("node").alias("y")), "bucket").where("x <> y")
             .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    left = distinct.select("node", "vector", "copies").toDF("a", "vector_a", "copies_a")
    right = distinct.select("node", "vector", "copies").toDF("b", "vector_b", "copies_b")
    links = saved(pairs.join(left, "a").join(right, "b").where(_dot("vector_a", "vector_b") >= cosine)
                  .select("a", "b", "copies_a", "copies_b"), "links")

    degrees = (links.select(F.col("a").alias("node"), F.col("copies_b").alias("n"))
               .union(links.select("b", "copies_a")).groupBy("node").agg(F.sum("n").alias("linked")))
    # A node is the smallest key of its equal vectors, so the smallest node of a component is its smallest key.
    roots = components(links)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    nodes = (distinct.select("node", "copies").join(degrees, "node", "left")
             .join(roots.join(smallest, "root"), "node", "left")
             .select("node", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    named = usable.join(usable.groupBy("vector").agg(F.min("id").alias("node")), "vector").select("id", "node")
    found = named.join(nodes, "node").select("id", "n_links", "component").distinct()
    return (rows.select(F.col(key).alias("id")).join(found, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
