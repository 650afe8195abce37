"""Hard negatives: for an anchor and each of its positives, the nearest rows of other labels that
score a little below the positive.

All rows are written in the order of a Hilbert curve, in blocks of neighbours, each with the
least and greatest value of every dimension. From these, interval arithmetic bounds the score
that an anchor can reach in a block, so an anchor only meets blocks that can hold its positives,
and then only those that can hold scores in the windows below them. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docrecon.llm.storage import saved
from docrecon.llm.vector_search import best_columns, hilbert_keys

BLOCK_ROWS = 8192
TEAM_ANCHORS = 2048
ZONES_AT_ONCE = 4096
DIMENSIONS = 6
BITS = 5
COMPARED = 256
HIGHEST = 2**56
NO_SCORE = -2**60
NO_LIST = "cast(null as array<bigint>)"


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond ``HIGHEST`` count as that."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -HIGHEST, HIGHEST).astype(np.int64)


def reach(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each row of ``x`` with any point of each box."""
    up, down = np.maximum(x, 0), np.minimum(x, 0)
    rounding = 1e-12 * (np.abs(x) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - rounding, up @ high.T + down @ low.T + rounding


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def in_blocks(points: DataFrame) -> DataFrame:
    """``points`` (``id``, ``length``, ``vector`` and more) in blocks of curve neighbours, written with the number of their ``block``."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = points.agg(F.count("*").alias("n"), F.avg(square / F.greatest(F.size("vector"), F.lit(1))).alias("spread")).first()
    spread = float(size.spread or 1) ** 0.5

    @F.pandas_udf("long")
    def along_curve(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), np.int64)
        lengths = vectors.map(len).to_numpy()
        for length in set(lengths.tolist()) - {0}:
            axes = np.linalg.qr(np.random.default_rng(length).normal(size=(length, min(DIMENSIONS, length))))[0]
            at = _matrix(vectors[lengths == length]) @ axes / spread
            cells = np.clip((at + 3) / 6 * 2**BITS, 0, 2**BITS - 1).astype(np.int64)
            out[lengths == length] = hilbert_keys(cells, BITS)
        return pd.Series(out)

    placed = saved(points.withColumn("curve", along_curve("vector")), "on_curve")
    return saved(placed.repartitionByRange(size.n // BLOCK_ROWS + 1, "length", "curve", "id")
                 .sortWithinPartitions("length", "curve", "id").withColumn("block", F.spark_partition_id()), "blocks")


def zone_maps(blocks: DataFrame) -> DataFrame:
    """The least (``low``) and greatest (``high``) value of every dimension in each stretch of a block."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            found = [(length, block, x.min(0), x.max(0)) for (length, block), part in rows.groupby(["length", "block"])
                     for x in [_matrix(part.vector)]]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["length", "block", "low", "high"]), pa.schema(
                [("length", pa.int32()), ("block", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))

    return saved(blocks.select("length", "block", "vector").mapInArrow(
        measure, "length int, block int, low array<double>, high array<double>"), "zones")


def blocks_to_read(anchors: DataFrame, zones: DataFrame, teams: int, pages: int) -> DataFrame:
    """Which blocks each team of anchors must meet: ``length``, ``team``, ``block``.

    An anchor needs those where it can reach a score from its ``floor`` to its ``ceiling``.
    """
    page = F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page")
    maps = zones.select("length", F.explode(F.sequence(F.lit(0), F.lit(teams - 1))).alias("team"), page, "block",
                        "low", "high", F.lit(None).cast("long").alias("floor"), F.lit(None).cast("long").alias("ceiling"))
    asking = anchors.select("length", "team", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page"),
                            F.lit(None).cast("int"), "vector", F.lit(None), "floor", "ceiling")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        maps, asking = group[group.block.notna()], group[group.block.isna()]
        needed = np.zeros(len(maps), bool)
        if len(maps) and len(asking):
            low, high = _matrix(maps.low), _matrix(maps.high)
            for start in range(0, len(asking), COMPARED):
                part = asking.iloc[start:start + COMPARED]
                least, most = (np.clip(x, -HIGHEST, HIGHEST) for x in reach(_matrix(part.low), low, high))
                needed |= ~((most < part.floor.to_numpy()[:, None]) | (least > part.ceiling.to_numpy()[:, None])).all(0)
        return maps[needed][["length", "team", "block"]].drop_duplicates()

    found = maps.union(asking).groupBy("length", "team", "page").applyInPandas(choose, "length int, team int, block int")
    return saved(found, "blocks_to_read")


def compared(blocks: DataFrame, anchors: DataFrame, meetings: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """What ``compare`` finds between the anchors of each team and the rows of each block that they meet."""
    rows = blocks.join(meetings, ["length", "block"]).select(
        "length", "team", "block", "id", "label", "vector", F.expr(NO_LIST).alias("positives"), F.expr(NO_LIST).alias("tops"), F.lit(False).alias("asks"))
    asking = anchors.drop("block").join(meetings, ["length", "team"]).select(
        "length", "team", "block", "id", "label", "vector", "positives", "tops", F.lit(True))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        group = group.assign(label=np.unique(group.label, return_inverse=True)[1])
        return compare(group[~group.asks], group[group.asks])

    return rows.union(asking).groupBy("length", "team", "block").applyInPandas(run, schema)


def best_positives(most: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A comparison that finds the first ``most`` other rows of each anchor's label."""

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor": [], "id": [], "score": []}, dtype="int64")]
        for part, score in _scored(rows, asking):
            other = (part.label.to_numpy()[:, None] != rows.label.to_numpy()) | (part.id.to_numpy()[:, None] == rows.id.to_numpy())
            out.append(_first(part.id.to_numpy(), rows.id.to_numpy(), np.where(other, NO_SCORE, score), most))
        return pd.concat(out)

    return compare


def best_negatives(most: int, least_percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A comparison that finds, for each positive, the first ``most`` rows of other labels in the window below it."""

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor", "positive", "positive_score", "id", "score"]
        out = [pd.DataFrame({c: [] for c in columns}, dtype="int64")]
        for part, score in _scored(rows, asking):
            score = np.where(part.label.to_numpy()[:, None] == rows.label.to_numpy(), NO_SCORE, score)
            for number in range(max(map(len, part.tops))):
                at = np.flatnonzero(part.tops.map(len) > number)
                top, positive = (np.array([x[number] for x in c.iloc[at]]) for c in (part.tops, part.positives))
                own = score[at]
                fits = (least_percent * top[:, None] <= 100 * np.maximum(own, -HIGHEST)) & (own <= top[:, None])
                found = _first(np.arange(len(at)), rows.id.to_numpy(), np.where(fits, own, NO_SCORE), most)
                which = found.anchor.to_numpy()
                out.append(found.assign(anchor=part.id.to_numpy()[at][which], positive=positive[which],
                                        positive_score=top[which])[columns])
        return pd.concat(out)

    return compare


def _scored(rows: pd.DataFrame, asking: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Some anchors at a time with their scores for all rows."""
    if len(rows):
        held = _matrix(rows.vector)
        for start in range(0, len(asking), COMPARED):
            part = asking.iloc[start:start + COMPARED]
            yield part, scores(_matrix(part.vector), held)


def _first(anchors: np.ndarray, ids: np.ndarray, score: np.ndarray, most: int) -> pd.DataFrame:
    """The highest scores of each anchor, equal ones by the smallest id; ``NO_SCORE`` is none."""
    most = min(most, score.shape[1])
    best = best_columns(score, most)
    found = pd.DataFrame({"anchor": np.repeat(anchors, most), "id": ids[best.ravel()],
                          "score": np.take_along_axis(score, best, 1).ravel()})
    return found[found.score > NO_SCORE]


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are multiplied by ``scale`` and rounded down, so that scores (inner products) are
    exact whole numbers. The positives of an anchor, a row where ``is_anchor`` holds, are its first
    other rows of the same label; the negatives of a positive are the first rows of other labels
    that score at least ``least_percent`` of it and no more than it. Higher scores come first, then
    smaller keys.

    Rows take no part if their key, label or vector is null or a component is null or not finite.
    Vectors only meet those of their own length. Keys are whole numbers; rows that repeat one
    count as the one with the smallest label and vector. An anchor without negatives gives no row.
    """
    # Doubles from 2**53 on are whole numbers already.
    whole = F.transform(F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale),
                        lambda x: F.when(F.abs(x) < 2**53, F.floor(x).cast("double")).otherwise(x))
    points = (rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole.alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks"))
              .where("id IS NOT NULL AND label IS NOT NULL")
              .where(F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
              .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("asks").alias("asks"))
              .select("id", "row.*", "asks", F.size("row.vector").alias("length")))
    blocks = in_blocks(points)
    zones = zone_maps(blocks)
    count = blocks.agg(F.count_if("asks").alias("anchors"), F.max("block").alias("block"), F.count("*").alias("rows")).first()
    teams, pages = count.anchors // TEAM_ANCHORS + 1, count.rows // (BLOCK_ROWS * ZONES_AT_ONCE) + 1
    team = F.floor(F.col("block") * teams / ((count.block or 0) + 1)).cast("int").alias("team")
    found = "anchor long, id long, score long"

    # The positives in an anchor's own block say how high others must score.
    anchors = saved(blocks.where("asks").select("length", team, "block", "id", "label", "vector", F.expr(NO_LIST).alias("positives"),
                                                F.expr(NO_LIST).alias("tops")), "anchors")
    near = compared(blocks, anchors.withColumn("team", F.col("block")),
                    anchors.select("length", F.col("block").alias("team"), "block").distinct(), best_positives(positives), found)
    floor = near.groupBy(F.col("anchor").alias("id")).agg(F.min("score").alias("floor"), F.count("*").alias("n"))
    asking = anchors.join(floor.where(F.col("n") == positives), "id", "left").select(
        "length", "team", "vector", F.coalesce("floor", F.lit(NO_SCORE)).alias("floor"), F.lit(-NO_SCORE).alias("ceiling"))
    meetings = blocks_to_read(asking, zones, teams, pages)
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = (compared(blocks, anchors, meetings, best_positives(positives), found)
              .withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
              .groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("score", "id")).alias("found"))
              .select("id", F.col("found.id").alias("positives"), F.col("found.score").alias("tops")))
    anchors = saved(anchors.drop("positives", "tops").join(chosen, "id"), "positives")

    # Below zero, no score is both in reach of the positive and below it.
    asking = anchors.selectExpr("length", "team", "vector", f"greatest(0, array_min(tops) * {least_percent} div 100) AS floor",
                                "array_max(tops) AS ceiling")
    meetings = blocks_to_read(asking, zones, teams, pages)
    ranked = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return (compared(blocks, anchors, meetings, best_negatives(negatives, least_percent),
                     "anchor long, positive long, positive_score long, id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
