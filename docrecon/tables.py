"""The intake desk's input tables, read from a folder of Parquet files.

``claim_files`` is a file listing with bytes (the binary-file schema),
``policy_register`` the policy table line by line, ``policy_changes`` requested
inserts and updates, and ``audit_decisions`` the auditors' decision log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.schemas import DECISIONS, DOCUMENTS, POLICY_CHANGES, POLICY_REGISTER

SCHEMAS = {
    "claim_files": DOCUMENTS,
    "policy_register": POLICY_REGISTER,
    "policy_changes": POLICY_CHANGES,
    "audit_decisions": DECISIONS,
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table with its declared column types (extra columns are not read)."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def claim_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed files with their bytes."""
    return read_input(spark, folder, "claim_files")


def policy_register(spark: SparkSession, folder: str) -> DataFrame:
    """The policy register, line by line."""
    return read_input(spark, folder, "policy_register")


def policy_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Requested policy inserts and updates."""
    return read_input(spark, folder, "policy_changes")


def audit_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The auditor decision log."""
    return read_input(spark, folder, "audit_decisions")
