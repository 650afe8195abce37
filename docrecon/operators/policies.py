"""Policy register maintenance: one policy per key, validation, upsert, conflicts.

Keys are compared in normal form (outer whitespace removed, upper case), so
`` pol-7 `` and ``POL-7`` are one policy. Every per-key reduction is a grouped
``min``/``max`` over a struct that leads with the ordering column, which Spark
pre-aggregates map-side; a key repeated on many lines never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.functions.text import normalize_reference, strip_ws
from docrecon.schemas import MONEY, POLICY_COLUMNS

ATTRIBUTES = [c for c in POLICY_COLUMNS if c != "reference_no"]

# Values a change request takes for every field it does not give.
DEFAULT_HOLDER = "Unknown"
DEFAULT_TYPE = "General"
DEFAULT_STATUS = "Active"
DEFAULT_LIMIT = "0.00"
DEFAULT_EFFECTIVE_DATE = dt.date(2026, 1, 1)

BARE_PREFIX = "POL-"


def _normalized(register: DataFrame) -> DataFrame:
    return (register.withColumn("_key", normalize_reference(F.col("reference_no")))
            .where(F.col("_key").isNotNull()))


def one_policy_per_key(register: DataFrame) -> DataFrame:
    """One row per normalised key: the attributes of its first register line, and that ``line_no``."""
    first = (_normalized(register).groupBy("_key")
             .agg(F.min(F.struct("line_no", *ATTRIBUTES)).alias("_first")))
    return first.select(F.col("_key").alias("reference_no"),
                        *[F.col(f"_first.{c}").alias(c) for c in ATTRIBUTES],
                        F.col("_first.line_no").alias("line_no"))


def register_conflicts(register: DataFrame) -> DataFrame:
    """Keys on two or more lines: line count, distinct attribute versions, first line."""
    reg = _normalized(register)
    lines = reg.groupBy("_key").agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))
    versions = reg.select("_key", *ATTRIBUTES).distinct().groupBy("_key").agg(F.count(F.lit(1)).alias("versions"))
    return (lines.where(F.col("lines") >= 2).join(versions, "_key")
            .select(F.col("_key").alias("reference_no"), "lines", "versions", "first_line_no"))


def validate_policies(changes: DataFrame) -> DataFrame:
    """Normalise change requests, fill defaults, and mark each valid or refused.

    A change sent twice (same ``change_seq``) counts once. Refusal reasons are
    checked in order: blank key, bare prefix, blank holder, negative limit.
    """
    once = changes.dropDuplicates(["change_seq"])
    key = F.upper(strip_ws(F.col("reference_no")))
    given_holder = strip_ws(F.col("policyholder"))

    def given_or(col: str, default) -> Column:
        return F.when(F.col(col).isNull(), F.lit(default)).otherwise(strip_ws(F.col(col)))

    normalized = once.select(
        "change_seq",
        key.alias("reference_no"),
        given_or("policyholder", DEFAULT_HOLDER).alias("policyholder"),
        given_or("policy_type", DEFAULT_TYPE).alias("policy_type"),
        given_or("policy_status", DEFAULT_STATUS).alias("policy_status"),
        F.coalesce(F.col("coverage_limit"), F.lit(DEFAULT_LIMIT).cast(MONEY)).alias("coverage_limit"),
        F.coalesce(F.col("effective_date"), F.lit(DEFAULT_EFFECTIVE_DATE)).alias("effective_date"),
        F.when(key.isNull() | (key == F.lit("")), F.lit("blank key"))
         .when(key == F.lit(BARE_PREFIX), F.lit("bare prefix"))
         .when(F.col("policyholder").isNotNull() & (given_holder == F.lit("")), F.lit("blank holder"))
         .when(F.col("coverage_limit") < 0, F.lit("negative limit"))
         .alias("refusal"),
    )
    return normalized.withColumn("is_valid", F.col("refusal").isNull()).select(
        "change_seq", *POLICY_COLUMNS, "is_valid", "refusal")


def upsert_policies(current: DataFrame, validated: DataFrame) -> DataFrame:
    """Apply valid changes: the latest change of a key replaces its whole row; new keys are added.

    ``current`` is one row per normalised key (as ``one_policy_per_key``);
    ``validated`` is the output of ``validate_policies``. Returns the six policy
    columns and ``change_seq`` (null for rows no change touched).
    """
    latest = (validated.where(F.col("is_valid")).groupBy("reference_no")
              .agg(F.max(F.struct("change_seq", *ATTRIBUTES)).alias("_last"))
              .select("reference_no", *[F.col(f"_last.{c}").alias(c) for c in ATTRIBUTES],
                      F.col("_last.change_seq").alias("change_seq")))
    untouched = (current.select(*POLICY_COLUMNS).join(latest.select("reference_no"), "reference_no", "left_anti")
                 .withColumn("change_seq", F.lit(None).cast("bigint")))
    return untouched.unionByName(latest.select(*POLICY_COLUMNS, "change_seq"))


def lookup_policies(silver: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per distinct cited reference with its policy, if any."""
    keys = silver.select("reference_no").where(F.col("reference_no").isNotNull()).distinct()
    found = policies.select("reference_no", "policyholder", "policy_type", "policy_status", "coverage_limit",
                            F.lit(True).alias("_found"))
    return (keys.join(found, "reference_no", "left")
            .select("reference_no", F.coalesce(F.col("_found"), F.lit(False)).alias("is_policy_found"),
                    "policyholder", "policy_type", "policy_status", "coverage_limit"))
