"""Reports, KPIs and listings over gold or the current-verdict view.

Counts are single grouped aggregations (partial aggregation map-side, so a hot
status or reference costs nothing extra); listings are distributed sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrecon.functions.labels import file_label, short_key, utc_date, utc_text
from docrecon.functions.money import format_money
from docrecon.functions.rules import DUPLICATE_STATUS
from docrecon.functions.text import base_name
from docrecon.schemas import MONEY


def status_counts(gold: DataFrame) -> DataFrame:
    """Rows per ``claim_status`` (``claims``); absent statuses give no row."""
    return gold.groupBy("claim_status").agg(F.count(F.lit(1)).alias("claims"))


def approval_rate_column(approved, total):
    """Truncated whole percent, exact in integers; null when there are no claims."""
    remainder = approved * 100 % total
    return F.when(total > 0, ((approved * 100 - remainder) / total).cast("int"))


def claim_kpis(current: DataFrame) -> DataFrame:
    """One row: total, approved, rejected, open duplicates, approval rate, review required."""
    counts = current.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("outcome") == "APPROVED").alias("approved"),
        F.count_if(F.col("outcome") == "REJECTED").alias("rejected"),
        F.count_if(F.col("claim_status").contains("DUPLICATE")).alias("duplicates"),
    )
    return counts.select(
        "total", "approved", "rejected", "duplicates",
        approval_rate_column(F.col("approved"), F.col("total")).alias("approval_rate"),
        (F.col("duplicates") > 0).alias("review_required"))


def approval_rate(current: DataFrame) -> DataFrame:
    """One row: the approval rate of the current verdicts."""
    return claim_kpis(current).select("approval_rate")


def status_by_day(gold: DataFrame) -> DataFrame:
    """Claims per UTC ingest day and status."""
    return (gold.groupBy(utc_date(F.col("ingested_time")).alias("day"), "claim_status")
            .agg(F.count(F.lit(1)).alias("claims")))


def outcome_by_policy_type(gold: DataFrame) -> DataFrame:
    """Claims per matched policy type (null for none) and outcome."""
    return gold.groupBy("policy_type_db", "outcome").agg(F.count(F.lit(1)).alias("claims"))


def policy_claim_summary(gold: DataFrame) -> DataFrame:
    """Per cited reference: volume, verdict counts and approved money."""
    approved = F.col("outcome") == "APPROVED"
    return (gold.where(F.col("reference_no").isNotNull()).groupBy("reference_no")
            .agg(F.bool_or("is_policy_found").alias("is_policy_found"),
                 F.count(F.lit(1)).alias("claims"),
                 F.count_if(approved).alias("approved"),
                 F.count_if(F.col("outcome") == "REJECTED").alias("rejected"),
                 F.count_if(F.col("outcome") == "DUPLICATE").alias("duplicates"),
                 F.sum(F.when(approved, F.coalesce(F.col("claim_amount"), F.lit(0).cast(MONEY)))
                       .otherwise(F.lit(0).cast(MONEY))).alias("approved_amount"))
            .withColumn("approved_amount", F.coalesce(F.col("approved_amount"), F.lit(0)).cast("decimal(28,2)")))


def unmatched_references(gold: DataFrame) -> DataFrame:
    """References that match no policy (NULL is its own group), with counts and times."""
    return (gold.where(~F.col("is_policy_found")).groupBy("reference_no")
            .agg(F.count(F.lit(1)).alias("claims"), F.min("ingested_time").alias("first_time"),
                 F.max("ingested_time").alias("last_time")))


def coverage_exceeded_report(gold: DataFrame) -> DataFrame:
    """Claims rejected for exceeding the limit, largest excess first, then by path."""
    return (gold.where(F.col("claim_status") == "REJECTED - COVERAGE EXCEEDED")
            .select("path", "reference_no", "claimant_name", "claim_amount", "coverage_limit_db", "amount_difference")
            .orderBy(F.col("amount_difference").desc(), F.col("path")))


def claimant_mismatch_report(gold: DataFrame) -> DataFrame:
    """Claims rejected because the claimant is not the policyholder, names side by side."""
    return (gold.where(F.col("claim_status") == "REJECTED - CLAIMANT MISMATCH")
            .select("path", "reference_no", "claimant_name", "policyholder_db"))


def duplicate_paths(gold: DataFrame) -> DataFrame:
    """Distinct paths of claims flagged as duplicates."""
    return gold.where(F.col("claim_status") == DUPLICATE_STATUS).select("path").distinct()


def audit_listing(gold: DataFrame) -> DataFrame:
    """Claimant and policy side by side, newest processed first, then by path."""
    return (gold.select("surrogate_key", "reference_no", "claimant_name", "policyholder_db", "claim_amount",
                        "coverage_limit_db", "claim_status", "rejection_reason", "is_duplicate", "path",
                        "processed_time")
            .orderBy(F.col("processed_time").desc(), F.col("path")).drop("processed_time"))


def money_texts(gold: DataFrame) -> DataFrame:
    """Amount and difference as dollar text per claim."""
    return gold.select("path", format_money(F.col("claim_amount")).alias("amount_text"),
                       format_money(F.col("amount_difference")).alias("difference_text"))


def claim_labels(gold: DataFrame) -> DataFrame:
    """Short key and file-and-time label per claim."""
    return gold.select("path", short_key(F.col("surrogate_key")).alias("short_key"),
                       file_label(F.col("path"), F.col("processed_time")).alias("file_label"))


def audit_timestamps(gold: DataFrame) -> DataFrame:
    """Ingest and processing instants with their UTC text."""
    return gold.select("path", "ingested_time", "processed_time",
                       utc_text(F.col("ingested_time")).alias("ingested_text"),
                       utc_text(F.col("processed_time")).alias("processed_text"))


def claims_report(current: DataFrame) -> DataFrame:
    """The display report: short key, money text and fills for missing values."""
    na = F.lit("N/A")
    limit = F.col("coverage_limit_db")
    return current.select(
        "path",
        short_key(F.col("surrogate_key")).alias("short_key"),
        F.coalesce(F.col("reference_no"), na).alias("ref_no"),
        F.coalesce(F.col("claimant_name"), na).alias("claimant"),
        format_money(F.coalesce(F.col("claim_amount"), F.lit(0).cast(MONEY))).alias("amount"),
        F.coalesce(F.col("claim_date"), na).alias("claim_date"),
        F.coalesce(F.col("policyholder_db"), F.lit("NOT FOUND")).alias("policy_owner"),
        F.coalesce(F.col("policy_status_db"), na).alias("policy_status"),
        F.when(limit.isNull() | (limit == 0), na).otherwise(format_money(limit)).alias("limit_text"),
        F.when(F.col("claim_status").contains("DUPLICATE"), F.lit("DUPLICATE"))
         .otherwise(F.col("claim_status")).alias("outcome_label"),
        F.col("rejection_reason").alias("audit_reason"),
        base_name(F.col("path")).alias("file_name"),
    )


def review_queue(current: DataFrame) -> DataFrame:
    """Claims still flagged as duplicates, with details and a console label."""
    label = F.concat(
        F.lit("Ref: "), F.coalesce(F.col("reference_no"), F.lit("None")),
        F.lit(" | "), F.coalesce(F.col("claimant_name"), F.lit("None")),
        F.lit(" | "), format_money(F.coalesce(F.col("claim_amount"), F.lit(0).cast(MONEY))),
        F.lit(" ("), utc_text(F.col("processed_time"), len("yyyy-MM-dd HH:mm")), F.lit(")"))
    return (current.where(F.col("claim_status").contains("DUPLICATE"))
            .select("path", "reference_no", "claimant_name", "claim_date", "claim_amount", "claim_reason",
                    "policyholder_db", "policy_type_db", "policy_status_db", "coverage_limit_db",
                    label.alias("label")))


def trace_lineage(gold: DataFrame, silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every gold verdict with its silver and bronze records; a missing layer gives false and nulls."""
    s = silver.select("path", F.lit(True).alias("_silver"), "surrogate_key", "claim_amount")
    b = bronze.select("path", F.lit(True).alias("_bronze"), "raw_text")
    return (gold.select("path", "claim_status").join(s, "path", "left").join(b, "path", "left")
            .select("path", F.coalesce(F.col("_bronze"), F.lit(False)).alias("bronze_found"),
                    F.coalesce(F.col("_silver"), F.lit(False)).alias("silver_found"),
                    "raw_text", "surrogate_key", "claim_amount", "claim_status"))
