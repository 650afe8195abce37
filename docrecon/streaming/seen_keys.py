"""The gold stream's memory: the content key of every claim so far, once, with its first batch.

A batch adds the keys that are new in it. Every ``RUNS`` batches their files are merged, and
every ``RUNS`` merges again, so a long history lies in few runs. The larger runs are divided into
buckets by a hash of the key, and a batch reads only the buckets that its own keys fall into.
Gold alone is enough to build the memory anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.operators.dedup import KEY
from docrecon.plans.workspace import Workspace
from docrecon.schemas import STREAMED_GOLD
from docrecon.sources import commits
from docrecon.sources.fs import join, subfolders
from docrecon.sources.layers import read_table, save_rows, write_table

RUNS = 8
BUCKETS = 256
SCHEMA = f"{KEY} string, batch_id long"


def _bucket() -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int").alias("bucket")


def _read(spark: SparkSession, runs: list[commits.Part], buckets: set[int] | None = None) -> DataFrame:
    """Keys of some runs, from all buckets or from these."""
    folders = []
    for folder in (run.folder for run in runs):
        divided = subfolders(folder)
        folders += [join(folder, name) for name in divided
                    if buckets is None or int(name.removeprefix("bucket=")) in buckets] if divided else [folder]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def _merge(keys: DataFrame, ws: Workspace, first: int, last: int) -> None:
    folder = commits.new_folder(ws.seen_keys, first, last)
    if last - first < RUNS:
        save_rows(keys.coalesce(1), folder)
    else:
        save_rows(keys.withColumn("bucket", _bucket()).repartition("bucket"), folder, partition_by=["bucket"])
    commits.commit_merge(ws.seen_keys, first, last, folder)


def earlier_keys(spark: SparkSession, ws: Workspace, batch: DataFrame, batch_id: int,
                 table_format: str = "parquet") -> DataFrame:
    """Keys that occur in gold before batch ``batch_id``, each once, from the buckets that ``batch`` needs."""
    before = [part.last for part in commits.parts(ws.gold) if part.first < batch_id]
    if before and commits.last_batch(ws.seen_keys) < min(max(before), batch_id - 1):
        gold = read_table(spark, ws.gold, STREAMED_GOLD, table_format).where(F.col("batch_id") < batch_id)
        _merge(gold.groupBy(KEY).agg(F.min("batch_id").alias("batch_id")), ws, -1, batch_id - 1)
    runs, buckets = commits.parts(ws.seen_keys), None
    if any(subfolders(run.folder) for run in runs):
        buckets = {row.bucket for row in batch.select(_bucket()).distinct().collect()}
    return _read(spark, runs, buckets).where(F.col("batch_id") < batch_id).select(KEY)


def remember(spark: SparkSession, ws: Workspace, gold: DataFrame, batch_id: int) -> None:
    """Add the new keys of a committed gold batch: those of its rows that are no duplicates."""
    write_table(gold.where("NOT is_duplicate").select(KEY, F.lit(batch_id).cast("long").alias("batch_id")),
                ws.seen_keys, number=batch_id)
    span = RUNS
    while (batch_id + 1) % (span * RUNS) == 0:
        span *= RUNS
    if (batch_id + 1) % span == 0:
        first = batch_id + 1 - span
        _merge(_read(spark, [run for run in commits.parts(ws.seen_keys) if run.first >= first]), ws, first, batch_id)
