"""Move a desk to another field grammar from its stored text, without the claim files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.functions.fields import NOTEBOOK, Grammar
from docrecon.operators.audit import current_gold, latest_decisions
from docrecon.plans.batch import read_bronze, write_gold, write_silver
from docrecon.plans.workspace import Workspace
from docrecon.schemas import GOLD
from docrecon.sources.layers import read_table


def migrate_field_grammar(spark: SparkSession, register: DataFrame, decisions: DataFrame, ws: Workspace,
                          target: Workspace, grammar: Grammar = NOTEBOOK) -> DataFrame:
    """Parse the bronze text of ``ws`` anew, judge all claims anew, and show each status before and after.

    The new silver and gold are written to ``target``, where each shows once it is complete; those of
    ``ws`` stay as they are. Duplicates are found among the new keys only. Auditor decisions apply by path.
    """
    silver = write_silver(spark, read_bronze(spark, ws), target, grammar)
    gold = write_gold(spark, silver, register, target)
    latest = latest_decisions(decisions)
    before = current_gold(read_table(spark, ws.gold, GOLD).select("path", "claim_status", "rejection_reason", "outcome", "is_duplicate"),
                          latest).select("path", F.col("claim_status").alias("status_before"))
    return current_gold(gold, latest).join(before, "path").select(
        "path", "surrogate_key", "reference_no", "claimant_name", "claim_date", "claim_amount", "is_duplicate",
        "status_before", F.col("claim_status").alias("status_after"), "is_override")
