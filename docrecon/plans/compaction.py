"""Merge the small files that the claim streams leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docrecon.plans.workspace import Workspace
from docrecon.schemas import BRONZE, INGEST_ERRORS, SILVER, STREAMED_GOLD
from docrecon.sources.layers import compact_table, data_files, read_table

REPORT = "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint"


def compact_claim_tables(spark: SparkSession, ws: Workspace, table_format: str = "parquet") -> DataFrame:
    """Merge small files of every streamed layer, and report each table's rows and files before and after.

    It may run between or beside the streams: they go on from their checkpoints, and results read
    before stay readable. An interrupted run changes nothing. Tables read by name go on reading the
    files of each batch.
    """

    def measure(path: str, schema: T.StructType) -> tuple[int, int]:
        return read_table(spark, path, schema, table_format).count(), data_files(path)

    report = []
    for name, path, schema in (("bronze", ws.bronze, BRONZE), ("silver", ws.silver, SILVER),
                               ("gold", ws.gold, STREAMED_GOLD), ("errors", ws.errors, INGEST_ERRORS)):
        before = measure(path, schema)
        compact_table(spark, path, schema, table_format)
        after = measure(path, schema)
        report.append((name, before[0], after[0], before[1], after[1]))
    return spark.createDataFrame(report, REPORT)
