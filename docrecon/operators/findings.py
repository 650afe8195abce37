"""Faults that the verdict rules let pass: approvals with something wrong, and copies with one changed detail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docrecon.functions import rules
from docrecon.functions.labels import utc_date
from docrecon.operators.dedup import flag_duplicates
from docrecon.operators.reconcile import join_policies
from docrecon.operators.skew import HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS, hot_keys, left_join_hot_split

COMPARED = ["reference_no", "claimant_name", "claim_date", "claim_amount"]


def calendar_date(text: Column) -> Column:
    """The day that ``yyyy-MM-dd`` or ``dd/MM/yyyy`` names; null if it is not in the calendar."""
    return F.coalesce(*(F.try_to_timestamp(text, F.lit(form)).cast("date") for form in ("yyyy-MM-dd", "dd/MM/yyyy")))


def approved_claims_audit(current: DataFrame, policies: DataFrame, **hot) -> DataFrame:
    """Approved claims with faults that no rule stopped, one row per claim and finding.

    ``current`` is gold after auditor decisions. A finding is the status of the rule that an auditor
    approved against, a missing amount, or a date that is not in the calendar, before cover or after
    submission. Equal days are no finding.
    """
    wanted = ["path", "ingested_time", "reference_no", "claim_amount", "claim_date", "is_override"]
    checks = ["is_policy_active", "is_name_matched", "is_limit_exceeded"]
    found = F.col("is_policy_found").alias("policy_found")
    approved = join_policies(current.where(F.col("outcome") == "APPROVED").select(*wanted, found, *checks), policies, **hot)
    approved = approved.withColumn("is_policy_found", F.col("policy_found")).withColumn("day", calendar_date(F.col("claim_date")))
    broken = [F.when(rule.fires(), rule.status) for rule in rules.CLAIM_RULES[1:-1]]
    findings = F.array(
        F.coalesce(*broken),
        F.when(F.col("claim_amount").isNull(), "NO AMOUNT"),
        F.when(F.col("day").isNull(), "NO VALID DATE"),
        F.when(F.col("day") < F.col("effective_date"), "BEFORE COVER"),
        F.when(F.col("day") > utc_date(F.col("ingested_time")), "AFTER SUBMISSION"))
    return approved.select("path", F.explode(F.array_compact(findings)).alias("finding"), "reference_no", "claim_amount",
                           "claim_date", "effective_date", "is_override")


def altered_resubmissions(silver: DataFrame, *, hot_limit: int = HOT_KEY_LIMIT,
                          hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Claims that repeat an earlier submission but for one changed detail, so that their content key is new.

    One row per claim that is not a flagged duplicate: ``path``, ``earlier_path`` (the earliest
    submission it matches) and ``changed_column``. The reason and three of reference, claimant, date
    and amount must be equal and not null; texts are compared in lower case.

    Claims equal in all but one column form a group. Its first submission and the first one with
    another value in that column answer for every claim in it, so no two claims are paired.
    """
    flagged = flag_duplicates(silver).select(
        "path", "ingested_time", "is_duplicate", F.md5(F.lower("claim_reason")).alias("reason"),
        *(F.lower(F.col(c).cast("string")).alias(c) for c in COMPARED))

    def version(changed: str) -> Column:
        same = [F.col("reason"), *(F.col(c) for c in COMPARED if c != changed)]
        known = reduce(Column.__and__, [c.isNotNull() for c in same])
        return F.when(known, F.struct(F.lit(changed).alias("changed_column"), F.md5(F.to_json(F.struct(*same))).alias("same"),
                                      F.col(changed).alias("value")))

    claims = (flagged.select("path", "ingested_time", "is_duplicate", F.explode(F.array_compact(F.array(*map(version, COMPARED)))).alias("v"))
              .select("path", "ingested_time", "is_duplicate", "v.value", F.concat_ws(":", "v.changed_column", "v.same").alias("group")))
    first = F.min(F.struct("ingested_time", "path")).alias("first")
    in_order = Window.partitionBy("group").orderBy("first")
    firsts = (claims.groupBy("group", "value").agg(first, F.count("*").alias("n"))
              .withColumn("place", F.row_number().over(in_order)).where("place <= 2")
              .groupBy("group").agg(F.min_by(F.struct("first", "value"), "place").alias("one"),
                                    F.max_by(F.struct("first", "value"), "place").alias("two"),
                                    F.count("*").alias("values"), F.sum("n").alias("rows")).where("values = 2"))
    hot = hot_keys(firsts, "group", rows_col="rows", limit=hot_limit, min_rows=hot_min_rows)
    joined = left_join_hot_split(claims.where("NOT is_duplicate"), firsts.select("group", "one", "two"), "group", hot, F.col("path"))
    other = F.when(F.col("one.value").eqNullSafe(F.col("value")), F.col("two.first")).otherwise(F.col("one.first"))
    return (joined.where("_matched").withColumn("earlier", other)
            .where(F.col("earlier") < F.struct("ingested_time", "path"))
            .groupBy("path").agg(F.min(F.struct("earlier", "group")).alias("match"))
            .select("path", F.col("match.earlier.path").alias("earlier_path"),
                    F.split_part("match.group", F.lit(":"), F.lit(1)).alias("changed_column")))
