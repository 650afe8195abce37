"""The policy table as headered CSV, kept as numbered versions.

Parquet and CSV folders cannot be updated in place, and overwriting a folder while
reading it destroys it, so every change to the policy table is written as a new
version folder ``v000001``, ``v000002``, ... under one root. Readers take the
newest version; older versions stay readable.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.schemas import MONEY, POLICIES, POLICY_COLUMNS
from docrecon.sources import fs

# The four policies a fresh installation starts with.
SEED_POLICIES = [
    ("POL-101", "John Smith", "Auto Insurance", "Active", Decimal("5000.00"), dt.date(2025, 1, 1)),
    ("POL-102", "Sarah Connor", "Home Insurance", "Active", Decimal("10000.00"), dt.date(2024, 6, 15)),
    ("POL-103", "Alice Johnson", "Health Insurance", "Expired", Decimal("25000.00"), dt.date(2023, 1, 1)),
    ("POL-104", "Tony Stark", "Commercial Liability", "Active", Decimal("500000.00"), dt.date(2025, 1, 1)),
]

VERSION_PREFIX = "v"


def read_policies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered policy CSV with the declared schema.

    Strings are kept exactly as written (outer spaces included); an empty field is
    null, and an empty limit reads as 0.00. Quoting is the standard one: a quoted value
    may hold commas and line breaks, and a doubled quote stands for one.
    """
    raw = (spark.read.schema(POLICIES).option("header", "true")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("escape", '"').option("multiLine", "true")
           .option("escape", '"').option("dateFormat", "yyyy-MM-dd").csv(path))
    strings = ["reference_no", "policyholder", "policy_type", "policy_status"]
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in strings],
                      F.coalesce(F.col("coverage_limit"), F.lit(0).cast(MONEY)).alias("coverage_limit"),
                      "effective_date")


def write_policies_csv(df: DataFrame, path: str) -> None:
    """Write the six policy columns in fixed order with a header (limits with two decimals)."""
    (df.select(*POLICY_COLUMNS).write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"').option("dateFormat", "yyyy-MM-dd").csv(path))


def versions(root: str) -> list[int]:
    """Version numbers present under a policy root, oldest first."""
    out = []
    for name in fs.subfolders(root):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    """Folder of one policy version."""
    return fs.join(root, f"{VERSION_PREFIX}{version:06d}")


def seed_policies(spark: SparkSession) -> DataFrame:
    """The seed policies as a DataFrame."""
    return spark.createDataFrame(SEED_POLICIES, POLICIES)


def write_policy_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a policy version (the next one unless given) and return its number."""
    if version is None:
        present = versions(root)
        version = (present[-1] + 1) if present else 1
    write_policies_csv(df, version_path(root, version))
    return version


def ensure_seeded(spark: SparkSession, root: str) -> int:
    """Write the seed policies as version 1 when the root holds no policy table at all."""
    present = versions(root)
    if present:
        return present[-1]
    return write_policy_version(seed_policies(spark), root, 1)


def read_latest_policies(spark: SparkSession, root: str) -> DataFrame:
    """The newest policy version; no rows when none was written."""
    present = versions(root)
    if not present:
        return spark.createDataFrame([], POLICIES)
    return read_policies_csv(spark, version_path(root, present[-1]))
