"""Auditor decisions: the decision in force per claim and the current verdict view.

Gold is never edited. Decisions live in an append-only log; the current verdict of
a claim is gold left-joined with the latest decision for its path. Both sides of
that join are unique on ``path``, so it needs no skew handling, and AQE broadcasts
the decision side whenever it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.functions.rules import outcome_class
from docrecon.operators.skew import HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS, hot_keys, key_counts, left_join_hot_split
from docrecon.schemas import CURRENT_GOLD, DECISIONS, columns

OVERRIDE_PREFIX = "Auditor Override: "
DEFAULT_COMMENT = "Manual Auditor Override"
DISMISSAL_PREFIX = "Auditor Confirmed Duplicate: "


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """One row per path: the winning decision and how many distinct decisions there were.

    Identical rows count once. The latest wins: largest ``audited_time``, then larger
    ``audited_by``, then larger ``new_status``.
    """
    distinct = decisions.select(*columns(DECISIONS)).dropDuplicates()
    winner = F.max(F.struct("audited_time", "audited_by", "new_status", "auditor_comment"))
    return (distinct.groupBy("path")
            .agg(winner.alias("_w"), F.count(F.lit(1)).alias("decisions"))
            .select("path", F.col("_w.new_status").alias("new_status"),
                    F.col("_w.auditor_comment").alias("auditor_comment"),
                    F.col("_w.audited_by").alias("audited_by"),
                    F.col("_w.audited_time").alias("audited_time"), "decisions"))


def override_reason(comment: Column) -> Column:
    """Explanation stored for an auditor decision; a missing comment reads the default."""
    return F.concat(F.lit(OVERRIDE_PREFIX), F.coalesce(comment, F.lit(DEFAULT_COMMENT)))


def current_gold(gold: DataFrame, latest: DataFrame) -> DataFrame:
    """Every gold row with the latest decision applied, plus the audit columns."""
    decided = latest.select("path", F.col("new_status").alias("_new_status"),
                            F.col("auditor_comment").alias("_comment"),
                            F.col("audited_by").alias("_audited_by"),
                            F.col("audited_time").alias("_audited_time"), F.lit(True).alias("_decided"))
    joined = gold.join(decided, "path", "left")
    is_decided = F.coalesce(F.col("_decided"), F.lit(False))
    status = F.when(is_decided, F.col("_new_status")).otherwise(F.col("claim_status"))
    replaced = {
        "claim_status": status,
        "rejection_reason": F.when(is_decided, override_reason(F.col("_comment"))).otherwise(F.col("rejection_reason")),
        "outcome": F.when(is_decided, outcome_class(F.col("_new_status"))).otherwise(F.col("outcome")),
    }
    return joined.select(
        *[replaced.get(c, F.col(c)).alias(c) for c in gold.columns],
        F.when(is_decided, F.lit(False)).otherwise(F.col("is_duplicate")).alias("is_quarantined"),
        is_decided.alias("is_override"),
        F.col("_audited_by").alias("audited_by"),
        F.col("_audited_time").alias("audited_time"),
    )


def apply_overrides(gold: DataFrame, latest: DataFrame) -> DataFrame:
    """The decided gold rows only, with the override columns."""
    current = current_gold(gold.join(latest.select("path"), "path", "left_semi"), latest)
    return current.select("path", "claim_status", "rejection_reason", "outcome", "is_quarantined",
                          "is_override", "audited_by", "audited_time")


def unknown_override_targets(latest: DataFrame, gold: DataFrame) -> DataFrame:
    """Decided paths that have no gold row, reported instead of silently ignored."""
    return (latest.join(gold.select("path"), "path", "left_anti")
            .select("path", "decisions", F.col("audited_time").alias("last_time")))


def current_gold_columns() -> list[str]:
    """Column names of the current-verdict view."""
    return columns(CURRENT_GOLD)


def decision_reversals(decisions: DataFrame) -> DataFrame:
    """Claims decided more than once: first and final decision, and whether the final one reversed it.

    Decision order is the same as for the decision in force. Only grouped min/max
    aggregates are used, so a path with very many decisions costs one row per task.
    """
    order = F.struct("audited_time", "audited_by", "new_status", "auditor_comment")
    distinct = decisions.select(*columns(DECISIONS)).dropDuplicates()
    return (distinct.groupBy("path")
            .agg(F.count(F.lit(1)).alias("decisions"), F.min(order).alias("_first"), F.max(order).alias("_final"))
            .where(F.col("decisions") >= 2)
            .select("path", "decisions",
                    F.col("_first.new_status").alias("first_status"), F.col("_first.audited_time").alias("first_time"),
                    F.col("_final.new_status").alias("final_status"), F.col("_final.audited_time").alias("final_time"),
                    (F.col("_first.new_status") != F.col("_final.new_status")).alias("reversed")))


def auditor_workload(decisions: DataFrame, files: DataFrame, *, hot_limit: int = HOT_KEY_LIMIT,
                     hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Per auditor: decisions, approvals, rejections, dismissals, claims touched and turnaround.

    Turnaround is the time from the claim file landing to the decision, in hours;
    decisions on paths that never landed have none. ``files`` is the file listing,
    unique on ``path``; the join to it routes very hot paths around the shuffle.
    """
    distinct = decisions.select(*columns(DECISIONS)).dropDuplicates()
    landed = files.select("path", F.col("modificationTime").alias("_landed"))
    hot = hot_keys(key_counts(distinct, "path"), "path", limit=hot_limit, min_rows=hot_min_rows)
    spread = F.concat_ws("|", F.col("audited_by"), F.col("audited_time").cast("string"), F.col("new_status"))
    joined = left_join_hot_split(distinct, landed, "path", hot, spread)
    hours = (F.unix_micros("audited_time") - F.unix_micros("_landed")) / F.lit(3_600_000_000)
    return (joined.groupBy("audited_by")
            .agg(F.count(F.lit(1)).alias("decisions"),
                 F.count_if(F.col("new_status") == "APPROVED").alias("approved"),
                 F.count_if(F.col("new_status") == "REJECTED").alias("rejected"),
                 F.count_if(F.coalesce(F.col("auditor_comment").startswith(DISMISSAL_PREFIX), F.lit(False)))
                 .alias("dismissals"),
                 F.count_distinct("path").alias("claims"),
                 F.avg(hours).alias("avg_turnaround_hours"),
                 F.max(hours).alias("max_turnaround_hours")))
