"""Publish the claim layers as named tables, so that analysts can query them by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.plans.batch import Layers
from docrecon.schemas import BRONZE, GOLD, INGEST_ERRORS, SILVER, columns
from docrecon.sources.layers import create_tables

PUBLISHED = {
    "bronze_claims": ("bronze", BRONZE),
    "silver_claims": ("silver", SILVER),
    "gold_claims_report": ("gold", GOLD),
    "ingest_errors": ("errors", INGEST_ERRORS),
}


def publish_layers(spark: SparkSession, layers: Layers, namespace: str, root: str,
                   table_format: str = "parquet") -> None:
    """Create the namespace and its tables below ``root`` where absent, and replace their rows."""
    create_tables(spark, namespace, root, {name: (schema, None) for name, (_, schema) in PUBLISHED.items()},
                  table_format)
    for name, (layer, schema) in PUBLISHED.items():
        getattr(layers, layer).select(*columns(schema)).write.insertInto(f"{namespace}.{name}", overwrite=True)


def table_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows of every published table, read by its name; those of gold for each status.

    A table without rows gives one row with none.
    """
    counts = []
    for name, (layer, _) in PUBLISHED.items():
        rows, status = spark.table(f"{namespace}.{name}"), F.lit(None).cast("string").alias("claim_status")
        if layer == "gold":
            found = rows.groupBy("claim_status").agg(F.count("*").alias("rows"))
            none = rows.agg(F.count("*").alias("rows")).where("rows = 0").select(status, "rows")
            found = found.union(none)
        else:
            found = rows.agg(F.count("*").alias("rows")).select(status, "rows")
        counts.append(found.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, counts)


def table_summary(spark: SparkSession, namespace: str, table_format: str) -> DataFrame:
    """Rows, distinct paths and ingest times of every published table, read by its name."""
    parts = [spark.table(f"{namespace}.{name}").agg(
        F.count("*").alias("rows"), F.count_distinct("path").alias("paths"),
        F.min("ingested_time").alias("first_ingested"), F.max("ingested_time").alias("last_ingested"))
        .select(F.lit(table_format).alias("table_format"), F.lit(name).alias("table_name"), "*")
        for name in PUBLISHED]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary
