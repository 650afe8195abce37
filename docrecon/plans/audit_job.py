"""The audit job: record decisions, refresh the current verdict view, archive decided files.

Decisions are appended to an overrides log keyed by path; gold is never edited in
place. Only decisions not yet in the log are appended (compared null-safely on
every column), so rerunning with the same log appends nothing, and archived files
are already gone from the review zone, so nothing moves twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.operators.audit import apply_overrides, current_gold, latest_decisions, unknown_override_targets
from docrecon.operators.routing import archive_manifest, quarantine_manifest
from docrecon.plans.quarantine_job import route_and_log
from docrecon.plans.workspace import Workspace
from docrecon.schemas import DECISIONS, columns
from docrecon.sources.fs import join
from docrecon.sources.layers import read_table, write_table
from docrecon.sources.review_zone import zone_listing

CURRENT_VIEW = "current_gold"


def append_decisions(spark: SparkSession, decisions: DataFrame, ws: Workspace) -> DataFrame:
    """Append decisions the log does not hold yet; return the whole log."""
    log = read_table(spark, ws.overrides, DECISIONS)
    names = columns(DECISIONS)
    incoming = decisions.select(*names).dropDuplicates()
    logged = log.select(*[F.col(c).alias(f"_log_{c}") for c in names])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_log_{c}")) for c in names])
    fresh = incoming.join(logged, same, "left_anti")
    write_table(fresh, ws.overrides, mode="append")
    return read_table(spark, ws.overrides, DECISIONS)


def auditor_override_job(spark: SparkSession, gold: DataFrame, decisions: DataFrame, ws: Workspace, *,
                         run_label: str = "latest") -> DataFrame:
    """Record decisions, refresh the current view, report unknown targets, archive decided files; return the decided rows."""
    log = append_decisions(spark, decisions, ws)
    latest = latest_decisions(log)
    current_gold(gold, latest).createOrReplaceTempView(CURRENT_VIEW)
    write_table(unknown_override_targets(latest, gold), ws.table("unknown_override_targets"))

    in_zone = zone_listing(spark, ws.review).select(F.col("filename").alias("src_name"))
    to_archive = archive_manifest(quarantine_manifest(gold), latest).join(in_zone, "src_name", "left_semi")
    route_and_log(spark, to_archive, ws.review, ws.archive, join(ws.routing_log, f"archive-{run_label}"),
                  src_col="src_name", dst_col="dst_name")
    return apply_overrides(gold, latest)
