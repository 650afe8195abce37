"""Intermediate tables in the shared folder, so that lost executors cost a reread and no more."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from docrecon.session import checkpoint_dir
from docrecon.sources.fs import join, resolve


TEXTS_PER_BATCH = 1_000


def batch_long_texts(spark: SparkSession) -> None:
    """Send whole texts to Python in batches of fewer rows than Spark's default, which suits numbers.

    It changes the session's setting, as the batch size is read when a plan runs; a smaller one stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, TEXTS_PER_BATCH)


def evaluated_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """The same Python function, but never run again for a filter on its result."""
    return function.asNondeterministic()


def new_path(spark: SparkSession, name: str) -> str:
    """A path of its own for one run under ``spark.checkpoint.dir``."""
    return join(checkpoint_dir(spark), f"docrecon/llm/{name}-{uuid4().hex}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written to a new shared table and read from there."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Store a small file in the shared folder and have Spark copy it to every executor.

    Returns the name under which tasks find it with ``SparkFiles.get``.
    """
    path = new_path(spark, name)
    filesystem, inner = resolve(path)
    filesystem.create_dir(inner.rpartition("/")[0], recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(content)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def local_copy(name: str) -> str:
    """Where a task finds a file shared by ``share_file``."""
    return SparkFiles.get(name)
