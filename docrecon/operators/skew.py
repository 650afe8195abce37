"""Skew-safe building blocks for joins and ranks on keys that may be very hot.

Claim data is heavily skewed: one fleet policy can be cited by a tenth of all
claims, and every form without readable fields shares one content key. A plain
shuffle join or ``Window.partitionBy(key)`` would send all rows of such a key to a
single task. The helpers here route the few hottest keys around the shuffle:

* ``hot_keys`` picks at most ``limit`` keys with at least ``min_rows`` rows, from a
  per-key count that Spark computes with map-side partial aggregation. The result
  is bounded by ``limit`` rows, so broadcasting it is safe at any data size.
* ``left_join_hot_split`` joins hot-key rows map-side against a broadcast of the
  right side's matching rows (at most ``limit`` rows, since the right side is
  unique on the key) and sends only the remaining rows through the shuffle join.
  Rows with a NULL key, which would all hash to one partition, are scattered by a
  per-row value and never match.
* ``rank_within_key`` computes ``row_number`` per key, cutting hot keys into slices
  and stitching the ranks of the slices together with offsets.

Which keys count as hot only changes the plan, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of so many keys can be broadcast safely. With the least number of rows below, more hot
# keys than that would take a billion rows; the skew-join rule splits what is left.
HOT_KEY_LIMIT = 10_000
HOT_KEY_MIN_ROWS = 100_000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key (``_rows``)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(counts: DataFrame, key: str, *, rows_col: str = "_rows", limit: int = HOT_KEY_LIMIT,
             min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The at most ``limit`` largest keys having at least ``min_rows`` rows."""
    return (counts.where(F.col(rows_col) >= F.lit(min_rows))
            .orderBy(F.col(rows_col).desc(), F.col(key)).limit(limit).select(key))


def left_join_hot_split(left: DataFrame, right: DataFrame, key: str, hot: DataFrame | None,
                        spread_by: Column, matched_col: str = "_matched") -> DataFrame:
    """``left LEFT JOIN right USING (key)`` for a ``right`` unique on ``key``.

    Returns the left columns, the right's other columns and ``matched_col`` (true
    when a right row matched). Hot keys are served from a bounded broadcast; the
    rest goes through a shuffle join whose keys are spread evenly. Without ``hot``, for a
    ``left`` with too few rows for a hot key, it is one ordinary join.
    """
    others = [c for c in right.columns if c != key]
    if hot is None:
        found = right.select(F.col(key).alias("_right_key"), *others, F.lit(True).alias(matched_col))
        return (left.join(found, F.col(key) == F.col("_right_key"), "left")
                .select(*left.columns, *others, F.coalesce(F.col(matched_col), F.lit(False)).alias(matched_col)))
    hot_side = right.join(F.broadcast(hot), key, "left_semi").select(
        F.col(key).alias("_hot_key"), *[F.col(c).alias(f"_hot_{c}") for c in others],
        F.lit(True).alias("_hot_hit"))
    hot_tags = hot.select(F.col(key).alias("_hot_tag"), F.lit(True).alias("_is_hot"))

    tagged = (left.join(F.broadcast(hot_tags), F.col(key) == F.col("_hot_tag"), "left")
              .join(F.broadcast(hot_side), F.col(key) == F.col("_hot_key"), "left"))
    probe = F.col("_is_hot").isNull() & F.col(key).isNotNull()
    tagged = (tagged.withColumn("_probe", probe)
              .withColumn("_join_key", F.when(probe, F.col(key))
                          .otherwise(F.concat(F.lit("\u0000"), spread_by.cast("string")))))

    cold_side = right.select(F.col(key).alias("_cold_key"), *[F.col(c).alias(f"_cold_{c}") for c in others],
                             F.lit(True).alias("_cold_hit"))
    joined = tagged.join(cold_side, (F.col("_join_key") == F.col("_cold_key")) & F.col("_probe"), "left")
    return joined.select(
        *[F.col(c) for c in left.columns],
        *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in others],
        F.coalesce(F.col("_hot_hit"), F.col("_cold_hit"), F.lit(False)).alias(matched_col),
    )


def rank_within_key(df: DataFrame, key: str, order: list[str], hot: DataFrame, *,
                    rank_col: str = "_rank", slice_by: Column | None = None) -> DataFrame:
    """``row_number() OVER (PARTITION BY key ORDER BY order)`` without one task per hot key.

    Cold keys use an ordinary window. Rows of hot keys are cut into slices by ``slice_by``, a
    value of the row that never falls along ``order`` (by default the first order column).
    Each slice is numbered on its own and continues from the rows of the earlier slices. A
    row's slice depends on the row alone, so recomputed stages always agree.
    """
    hot_tags = hot.select(F.col(key).alias("_hot_tag"), F.lit(True).alias("_is_hot"))
    tagged = df.join(F.broadcast(hot_tags), F.col(key) == F.col("_hot_tag"), "left")

    cold = tagged.where(F.col("_is_hot").isNull()).drop("_hot_tag", "_is_hot")
    cold = cold.withColumn(rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order)))

    hot_rows = (tagged.where(F.col("_is_hot")).drop("_hot_tag", "_is_hot")
                .withColumn("_slice", F.col(order[0]) if slice_by is None else slice_by))
    local = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order))
    before = Window.partitionBy("_key").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (hot_rows.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_from")).agg(F.count("*").alias("_n"))
               .select("_key", "_from", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    same_slice = (F.col(key) == F.col("_key")) & F.col("_slice").eqNullSafe(F.col("_from"))
    ranked_hot = (hot_rows.withColumn("_local", local).join(offsets, same_slice)
                  .withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int"))
                  .drop("_slice", "_local", "_offset", "_key", "_from"))
    return cold.unionByName(ranked_hot)
