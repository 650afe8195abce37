"""Resubmission detection on the content key.

The first submission of a key, ordered by ``(ingested_time, path)``, is the
original; every later one is a duplicate, whatever the original's verdict.

The original of each key is found with a grouped ``min`` (map-side partial
aggregation, so even a key holding a third of all rows costs one row per task),
and rows are then marked by joining on ``path``, which is unique and evenly
spread. No step groups all rows of one key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.functions.labels import utc_date
from docrecon.operators.skew import (HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS, hot_keys, key_counts,
                                     left_join_hot_split, rank_within_key)

KEY = "surrogate_key"
MOST_FILTER_BITS = 1 << 28
ORDER = ["ingested_time", "path"]


def first_submissions(silver: DataFrame) -> DataFrame:
    """Per key: the original's path and time, the number of submissions and the last time."""
    return (silver.groupBy(KEY)
            .agg(F.min(F.struct(*ORDER, "reference_no")).alias("_first"),
                 F.count(F.lit(1)).alias("submissions"),
                 F.max("ingested_time").alias("last_time"))
            .select(KEY, F.col("_first.path").alias("original_path"),
                    F.col("_first.ingested_time").alias("first_time"),
                    F.col("_first.reference_no").alias("original_reference_no"),
                    "submissions", "last_time"))


def filter_bits(rows: int) -> int:
    """Size of the filter for so many rows: 16 bits for each, up to ``MOST_FILTER_BITS``."""
    return min(1 << max(16 * rows, 1 << 16).bit_length(), MOST_FILTER_BITS)


def repeated_slots(silver: DataFrame, slot: Column) -> DataFrame:
    """A filter of the keys that may repeat: bitmaps of the slots that several rows fall into.

    Only slot numbers are shuffled for it.
    """
    slots = silver.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).where("n > 1")
    return (slots.groupBy(F.bitmap_bucket_number("slot").alias("_page"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")))


def flag_duplicates(silver: DataFrame) -> DataFrame:
    """Silver rows plus ``is_duplicate``.

    Most keys occur once. A small filter tells their rows apart, and these are done where they
    are; only rows whose key may repeat are shuffled for an exact check. ``silver`` is read
    several times, so it should be a written table.
    """
    slot = F.pmod(F.xxhash64(KEY), F.lit(filter_bits(silver.count())))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    tagged = (silver.withColumn("_page", F.bitmap_bucket_number(slot)).join(F.broadcast(repeated_slots(silver, slot)), "_page", "left")
              .withColumn("_may_repeat", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))))
    once, rest = (tagged.where(which).select(*silver.columns) for which in ("NOT _may_repeat", "_may_repeat"))
    return once.withColumn("is_duplicate", F.lit(False)).unionByName(_check_duplicates(rest))


def _check_duplicates(silver: DataFrame) -> DataFrame:
    originals = first_submissions(silver).select(F.col("original_path").alias("_original_path"),
                                                 F.lit(True).alias("_is_original"))
    return (silver.join(originals, F.col("path") == F.col("_original_path"), "left")
            .withColumn("is_duplicate", F.col("_is_original").isNull())
            .drop("_original_path", "_is_original"))


def duplicate_groups(silver: DataFrame) -> DataFrame:
    """Keys submitted at least twice: how often, the original and the time span."""
    return (first_submissions(silver).where(F.col("submissions") >= 2)
            .select(KEY, "submissions", "original_path", "first_time", "last_time",
                    F.col("original_reference_no").alias("reference_no")))


def flag_seen_keys(batch: DataFrame, history: DataFrame, *, hot_limit: int = HOT_KEY_LIMIT,
                   hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Batch rows plus ``seen_before``: the key occurs somewhere in ``history``.

    Copies inside the batch do not mark each other here; repeated history keys
    count once.
    """
    # The distinct is combined before its shuffle, so a key with very many earlier rows
    # reaches the join as one row from each task.
    hot = hot_keys(key_counts(batch, KEY), KEY, limit=hot_limit, min_rows=hot_min_rows)
    return mark_seen(batch, history.select(KEY).distinct(), hot)


def mark_seen(batch: DataFrame, keys: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Batch rows plus ``seen_before``, for earlier ``keys`` that are unique."""
    joined = left_join_hot_split(batch, keys.withColumn("_seen", F.lit(True)), KEY, hot, F.col("path"))
    return joined.withColumn("seen_before", F.coalesce(F.col("_seen"), F.lit(False))).drop("_seen", "_matched")


def resubmission_lag(silver: DataFrame, *, hot_limit: int = HOT_KEY_LIMIT,
                     hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Every duplicate with its original, the delay in whole seconds and its copy number."""
    firsts = first_submissions(silver)
    hot = hot_keys(firsts, KEY, rows_col="submissions", limit=hot_limit, min_rows=hot_min_rows)
    ranked = rank_within_key(silver.select("path", KEY, "ingested_time"), KEY, ORDER, hot,
                             slice_by=utc_date(F.col("ingested_time")))
    copies = ranked.where(F.col("_rank") > 1)
    with_original = left_join_hot_split(
        copies, firsts.select(KEY, "original_path", "first_time"), KEY, hot, F.col("path"))
    lag_micros = F.unix_micros(F.col("ingested_time")) - F.unix_micros(F.col("first_time"))
    return with_original.select(
        "path", "original_path",
        F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
        (F.col("_rank") - 1).cast("int").alias("copy_number"))


def flag_against(batch: DataFrame, keys: DataFrame, *, hot_limit: int = HOT_KEY_LIMIT,
                 hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Batch rows plus ``is_duplicate`` judged against earlier data and earlier batch rows.

    A row is a duplicate when its key is one of ``keys`` (committed before this batch, each once)
    or on an earlier row of the batch itself. This is how a stream or a second wave keeps the
    memory of seen keys without reprocessing old rows.

    ``batch`` is read several times, so it should be a written table. Hot keys are only looked
    for if it has enough rows for one.
    """
    hot = None
    if batch.count() >= hot_min_rows:
        hot = hot_keys(key_counts(batch, KEY), KEY, limit=hot_limit, min_rows=hot_min_rows)
    seen = mark_seen(flag_duplicates(batch), keys, hot)
    return (seen.withColumn("is_duplicate", F.col("is_duplicate") | F.col("seen_before"))
            .drop("seen_before"))


def flag_resubmissions(batch: DataFrame, keys: DataFrame) -> DataFrame:
    """The flags of ``flag_against``, from one narrow scan of the batch and one of its whole rows.

    The first row of each key in the batch is looked up in ``keys``, so both sides of that join hold
    a key once and none is hot. The rows are then marked by their path.
    """
    new = (batch.groupBy(KEY).agg(F.min(F.struct(*ORDER)).alias("_first")).join(keys, KEY, "left_anti")
           .select(F.col("_first.path").alias("_new_path"), F.col(KEY).alias("_new_key"), F.lit(True).alias("_is_new")))
    is_it = (F.col("path") == F.col("_new_path")) & F.col(KEY).eqNullSafe(F.col("_new_key"))
    return batch.join(new, is_it, "left").select(*batch.columns, F.col("_is_new").isNull().alias("is_duplicate"))


def flag_incremental(batch: DataFrame, history: DataFrame, **hot) -> DataFrame:
    """``flag_against`` the keys of earlier rows, which may repeat."""
    return flag_against(batch, history.select(KEY).distinct(), **hot)
